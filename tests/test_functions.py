"""Tests for column functions, using plain Python as the reference where possible."""

import json
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tagtide.functions import tags, times
from tagtide.functions.fractions import fraction_sort_key
from tagtide.functions.text import words
from tagtide.sources.question_json import FIELD_READERS, decode_messages, parse_messages
from tests.support import at, create_df, question_object


def evaluate(spark, function, sql_type, values):
    df = create_df(spark, enumerate(values), f"position int, value {sql_type}")
    results = dict(df.select("position", function(F.col("value"))).collect())
    return [results[position] for position in range(len(values))]


@pytest.mark.parametrize(
    "function, cases",
    [
        (tags.tag_pieces, {"a||a": ["a", "", "a"], "": [""], None: None}),
        (tags.tag_set, {"b||a|b| a": ["b", "a", " a"], "": [], "{a": None, None: None}),
        (tags.tag_form, {"{}": "brace", "{": "pipe", "": "pipe", None: "missing"}),
        (
            tags.normalize_tags,
            {'{a,"c++",}': "a|c++|", "{}": "", '"a",b': '"a",b', None: None},
        ),
        (
            tags.split_either_form,
            {"{a|b,,c}": ["a|b", "c"], "a,b||c": ["a,b", "c"], "{}": []},
        ),
        (
            words,
            {
                "C++ or c#, &quot;C++&quot;? Größe_2": ["c++", "or", "c#", "größe_2"],
                None: [],
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, "string", list(cases)) == list(cases.values())


def test_tokenization_does_not_truncate_long_text(spark):
    assert evaluate(spark, words, "string", ["filler " * 50_000 + "last"]) == [
        ["filler", "last"]
    ]


def test_from_epoch_seconds_supports_years_1_to_9999(spark):
    first = times.FIRST_EPOCH_SECOND
    last = times.LAST_EPOCH_SECOND
    actual = evaluate(
        spark, times.from_epoch_seconds, "bigint", [first - 1, first, last, last + 1]
    )
    assert actual == [None, at("0001-01-01"), at("9999-12-31 23:59:59"), None]


def test_to_epoch_seconds_rounds_down_and_ignores_dst(spark):
    timestamps = [at("1969-12-31 23:59:59.5"), at("2024-03-10 02:30:00.999")]
    assert evaluate(spark, times.to_epoch_seconds, "timestamp_ntz", timestamps) == [
        -1,
        1710037800,
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    base = 10**17
    pairs = [(base + i, 3 * base + j) for i in range(4) for j in range(4)]
    pairs += [(0, 5), (1, 3), (2, 6), (7, 2), (base, 1)]
    df = create_df(spark, pairs, "top bigint, bottom bigint")
    actual = df.orderBy(
        fraction_sort_key(F.col("top"), F.col("bottom")), F.desc("top")
    ).collect()
    assert actual == sorted(pairs, key=lambda pair: (Fraction(*pair), -pair[0]))


def is_json_object(payload: bytes) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(payload.decode(), parse_constant=reject_constant), dict
        )
    except ValueError:
        return False


@pytest.mark.parametrize("fields", [list(FIELD_READERS), ["question_id"]])
def test_json_parsing_matches_python_on_malformed_messages(spark, fields):
    # Fuzz the parser with synthetic messages and random mutations.
    rng = random.Random(3)
    valid_payload = json.dumps(
        question_object(1, owner={"user_id": None}, body='é\n"')
    ).encode()
    fragments = [
        b"",
        b",",
        b'"',
        b"}",
        b"]",
        b"{",
        b"\\",
        b"\xff",
        b"\n",
        b"0",
        b"-",
        b"e",
        b"/",
    ]
    payloads = [
        b'{}, {"end_of_text": 1}]}',
        b'{"end_of_text": 1}',
        b'{"title": {"a": 1, "a": 2}}',
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_payload) + 1)
        payloads.append(
            valid_payload[:offset]
            + rng.choice(fragments)
            + valid_payload[offset + rng.randrange(3) :]
        )
    messages = create_df(spark, [(payload,) for payload in payloads], "payload binary")
    parsed_df = parse_messages(messages, fields)
    for payload, is_object in parsed_df.select(
        "payload", F.col("item").isNotNull()
    ).collect():
        assert is_object == is_json_object(payload), payload


def test_decode_messages_reports_first_validation_error(spark):
    missing_title = {
        key: value for key, value in question_object(1).items() if key != "title"
    }
    cases = [
        (question_object(1, title=None, tags=None, score=None), (None, None)),
        (question_object(1, tags=[]), (None, None)),
        ([question_object(1)], ("not_json", None)),
        ({**missing_title, "question_id": "1"}, ("missing_key", "title")),
        (question_object(1.0), ("bad_value", "question_id")),
        (
            question_object(1, creation_date=1781654400000),
            ("bad_value", "creation_date"),
        ),
        (question_object(1, title=7, score="7"), ("bad_value", "title")),
        (question_object(1, tags=["", None]), ("bad_value", "tags")),
        (question_object(1, tags=[None]), ("bad_value", "tags")),
        (question_object(1, score=2**31), ("bad_value", "score")),
    ]
    rows = [(index, json.dumps(case).encode()) for index, (case, _) in enumerate(cases)]
    decoded_df = decode_messages(create_df(spark, rows, "number int, payload binary"))
    actual = decoded_df.orderBy("number").select("reason", "bad_field").collect()
    assert actual == [expected for _, expected in cases]
