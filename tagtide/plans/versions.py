"""Question version history (SCD Type 2). The store itself retains only the first version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.tags import normalize_tags
from tagtide.operators.lookup import drop_listed, keep_listed
from tagtide.operators.ranking import (
    find_hot_keys,
    assign_single_range,
    split_into_ranges,
    with_adjacent_value,
    with_running_total,
)
from tagtide.plans.store_upkeep import EDITABLE_COLUMNS, read_valid_messages
from tagtide.sources.inputs import read_input
from tagtide.sources.schemas import QUEUE_ORDER
from tagtide.sources.warehouse import save_table
from tagtide.sources.workspace import materialize, new_work_dir


def _find_changes(records: DataFrame) -> DataFrame:
    """Return records that differ from the previous one, flagging tag changes as ``retagged``."""
    current = F.struct(*EDITABLE_COLUMNS)
    previous = F.col("before")
    return (
        with_adjacent_value(records, "before", EDITABLE_COLUMNS, ["id"], QUEUE_ORDER)
        .filter(~current.eqNullSafe(previous))
        .withColumn(
            "retagged", previous.isNotNull() & ~previous.tags.eqNullSafe(F.col("tags"))
        )
        .drop("before")
    )


def _to_versions(changes: DataFrame) -> DataFrame:
    """Assign each change a version number and a validity interval ending at the next change."""
    numbered = with_running_total(changes, "version_no", F.lit(1), ["id"], QUEUE_ORDER)
    publish_time = F.col("publish_time")
    return with_adjacent_value(
        numbered, "valid_to", publish_time, ["id"], QUEUE_ORDER, ahead=True
    ).select(
        "id",
        F.col("version_no").cast("int"),
        *EDITABLE_COLUMNS,
        publish_time.alias("valid_from"),
        "valid_to",
        "retagged",
    )


def build_version_history(
    stored_questions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return one row per interval in which a question's editable columns were unchanged.

    The stored row comes first, then the decoded messages in queue order. Hot keys (frequently
    republished questions) are split into ranges across tasks. That takes several shuffles, so the
    other questions are not split. ``messages`` must be cheap to read more than once.
    """
    initial = stored_questions.withColumn("tags", normalize_tags(F.col("tags"))).select(
        "id", *EDITABLE_COLUMNS
    )
    updates = messages.select("id", *EDITABLE_COLUMNS, *QUEUE_ORDER).distinct()
    records = updates.unionByName(initial, allowMissingColumns=True)

    hot_keys = find_hot_keys(messages, "id")
    regular_changes = _find_changes(assign_single_range(drop_listed(records, hot_keys)))
    hot_key_changes = materialize(
        _find_changes(
            split_into_ranges(keep_listed(records, hot_keys), "id", *QUEUE_ORDER)
        )
    )
    return _to_versions(regular_changes).unionByName(_to_versions(hot_key_changes))


def question_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every question version with its validity interval, to show edits and retagging.

    A version starts whenever title, tags, score or answers change, including reverts.
    ``valid_from`` is null for the initial stored row; ``valid_to`` is null for the latest version.
    """
    work_dir = work_dir or new_work_dir(spark)
    stored_questions = read_input(spark, data_dir, "stored_questions")
    versions = build_version_history(
        stored_questions, read_valid_messages(spark, data_dir, work_dir)
    )
    return save_table(versions, work_dir, "question_version_history")
