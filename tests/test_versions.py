"""Tests for question version history: results with and without hot keys, and shuffle counts."""

import pytest

from tagtide.plans.versions import build_version_history
from tagtide.sources.workspace import materialize
from tests.support import assert_same_rows, at, create_df, physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")

STORED_SCHEMA = "id bigint, title string, tags string, score int, answer_count int"
DECODED_MESSAGE_SCHEMA = (
    f"{STORED_SCHEMA}, publish_time timestamp_ntz, message_id bigint"
)
MAY, JUNE = at("2026-05-01"), at("2026-06-01")


def make_unique_messages(count: int) -> list[tuple]:
    """Return one message for each of ``count`` questions, with ids starting at 1000."""
    return [(n, "t", "r", 0, 0, MAY, n) for n in range(1000, 1000 + count)]


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "others", [0, 100, 900], ids=["all hot", "one hot", "none hot"]
)
def test_nulls_and_duplicates_produce_same_versions_regardless_of_skew(spark, others):
    stored_rows = [
        (1, None, "{r}", None, 0),
        (None, "no id", None, 0, 0),
        (3, "", "", 0, 0),
    ]
    messages = [
        (1, None, "r", None, 0, None, 1),
        (1, None, None, None, None, None, 2),
        (1, None, None, None, None, MAY, 3),
        (1, "", None, None, None, MAY, 4),
        (1, None, "r", None, 0, JUNE, 0),
        (2, None, None, None, None, JUNE, 5),
    ]
    messages_df = create_df(
        spark,
        [*messages[::-1], *make_unique_messages(others), *messages],
        DECODED_MESSAGE_SCHEMA,
    )
    assert_same_rows(
        build_version_history(
            create_df(spark, stored_rows * 2, STORED_SCHEMA), messages_df
        ).collect(),
        [
            (None, 1, "no id", None, 0, 0, None, None, False),
            (1, 1, None, "r", None, 0, None, None, False),
            (1, 2, None, None, None, None, None, MAY, True),
            (1, 3, "", None, None, None, MAY, JUNE, False),
            (1, 4, None, "r", None, 0, JUNE, None, True),
            (2, 1, None, None, None, None, JUNE, None, False),
            (3, 1, "", "", 0, 0, None, None, False),
            *(
                (n, 1, "t", "r", 0, 0, MAY, None, False)
                for n in range(1000, 1000 + others)
            ),
        ],
    )


@pytest.mark.parametrize("ids", [[], [1, 2]])
def test_without_messages_each_stored_question_has_one_version(spark, ids):
    stored_df = create_df(spark, [(n, "t", "r", 0, 0) for n in ids], STORED_SCHEMA)
    versions_df = build_version_history(
        stored_df, create_df(spark, [], DECODED_MESSAGE_SCHEMA)
    )
    assert collect_sorted(versions_df) == [
        (n, 1, "t", "r", 0, 0, None, None, False) for n in ids
    ]


def test_non_skewed_keys_use_one_shuffle_after_deduplication(spark):
    stored_df = create_df(spark, [(1000, "t", "go", 0, 0)], STORED_SCHEMA)
    plan = final_plan(
        build_version_history(
            stored_df,
            create_df(spark, make_unique_messages(100), DECODED_MESSAGE_SCHEMA),
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_shuffle_input_does_not_duplicate_columns_in_struct(spark):
    # Read from a file, since Spark folds expressions over local rows out of the plan.
    stored_df = materialize(create_df(spark, [(1000, "t", "go", 0, 0)], STORED_SCHEMA))
    plan = final_plan(
        build_version_history(
            stored_df,
            create_df(spark, make_unique_messages(100), DECODED_MESSAGE_SCHEMA),
        )
    )
    _, shuffle_input_plan = plan.split("Exchange", 1)
    assert "FileScan" in shuffle_input_plan and "struct(" not in shuffle_input_plan


def test_only_hot_keys_are_split_into_segments(spark):
    edits = [(7, "t", "r", n, 0, JUNE, n) for n in range(1, 60)]
    stored_df = create_df(
        spark, [(7, "t", "r", 0, 0), (8, "t", "r", 0, 0)], STORED_SCHEMA
    )
    versions_df = build_version_history(
        stored_df,
        create_df(spark, edits + make_unique_messages(240), DECODED_MESSAGE_SCHEMA),
    )
    assert collect_sorted(versions_df.filter("id = 7"), "score", "version_no") == [
        (n, n + 1) for n in range(60)
    ]
    segmented_df = spark.read.parquet(*versions_df.inputFiles())
    assert set(collect_sorted(segmented_df, "id", "stretch")) == {
        (7, 0),
        (7, 1),
        (7, 2),
    }
