"""Parsing and validation of the question JSON in API pages and queue messages."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import json_values as json
from tagtide.functions.tags import join_tags
from tagtide.functions.times import from_epoch_seconds

# The parser for each field, in the order in which validation errors are reported.
FIELD_READERS = {
    "question_id": json.as_integer,
    "creation_date": lambda value: from_epoch_seconds(json.as_integer(value)),
    "title": json.as_string,
    "tags": json.as_string_list,
    "score": lambda value: json.as_integer(value, "int"),
    "answer_count": lambda value: json.as_integer(value, "int"),
}


@dataclass(frozen=True)
class FieldRules:
    """Validation rules: the fields that may be JSON null, and defaults for optional fields."""

    nullable: tuple[str, ...]
    defaults: dict[str, object]


MESSAGE_RULES = FieldRules(
    nullable=("title", "tags", "score", "answer_count"), defaults={}
)
BACKFILL_RULES = FieldRules(
    nullable=("title", "score", "answer_count"),
    defaults={"title": None, "tags": "", "score": 0, "answer_count": 0},
)


def with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark inlines a regular column's expression into every filter that uses it, but it never pushes
    a filter below the generator that produces the column.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_json_object(
    df: DataFrame, name: str, text: Column, keys: Iterable[str]
) -> DataFrame:
    """Parse ``keys`` from the JSON object in ``text`` into the struct column ``name``."""
    # JSON allows duplicate keys (the last value is used). Spark only exposes this per session.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_columns_evaluated_once(df, json.parse_object(text, keys).alias(name))


def parse_messages(
    messages: DataFrame, fields: Iterable[str] = FIELD_READERS
) -> DataFrame:
    """Parse the binary ``payload`` into ``item``, which is null if it isn't a JSON object."""
    return with_json_object(messages, "item", F.col("payload").cast("string"), fields)


def with_fields(items: DataFrame, *names: str) -> DataFrame:
    """Add ``item`` fields as columns; null if missing, of the wrong type or out of range."""
    columns = [FIELD_READERS[name](F.col(f"item.{name}")).alias(name) for name in names]
    return with_columns_evaluated_once(items, *columns)


def with_message_fields(messages: DataFrame, *names: str) -> DataFrame:
    """Extract only the named fields from each message, using ``with_fields``."""
    return with_fields(parse_messages(messages, names), *names).drop("item")


def creation_epoch() -> Column:
    """Return ``item.creation_date`` as a raw integer, without a timestamp range check."""
    return json.as_integer(F.col("item.creation_date"))


def decode_questions(items: DataFrame, rules: FieldRules) -> DataFrame:
    """Add the question columns decoded from ``item``, along with the validation result.

    ``reason`` is null for a valid item. Otherwise it is ``not_json``, ``missing_key`` or
    ``bad_value``, and ``bad_field`` names the first field with that error.
    """
    raw_fields = {name: F.col(f"item.{name}") for name in FIELD_READERS}
    missing, invalid = [], []
    for name, raw_value in raw_fields.items():
        if name not in rules.defaults:
            missing.append(F.when(raw_value.isNull(), name))
        needs_value = raw_value.isNotNull()
        if name in rules.nullable:
            needs_value &= ~F.is_variant_null(raw_value)
        invalid.append(F.when(F.col(name).isNull() & needs_value, name))
    first_missing = F.coalesce(*missing)
    first_invalid = F.coalesce(*invalid)
    validation_columns = {
        "reason": F.when(F.col("item").isNull(), "not_json")
        .when(first_missing.isNotNull(), "missing_key")
        .when(first_invalid.isNotNull(), "bad_value"),
        "bad_field": F.when(
            F.col("item").isNotNull(), F.coalesce(first_missing, first_invalid)
        ),
    }
    columns_with_defaults = {
        name: F.when(raw_fields[name].isNull(), F.lit(default)).otherwise(F.col(name))
        for name, default in rules.defaults.items()
    }
    return (
        with_fields(items, *FIELD_READERS)
        .withColumns({**validation_columns, "tags": join_tags("tags")})
        .withColumns(columns_with_defaults)
        .withColumnRenamed("question_id", "id")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode queue messages with ``decode_questions``. Only invalid ones keep their ``payload``."""
    decoded_df = decode_questions(parse_messages(messages), MESSAGE_RULES)
    return decoded_df.withColumn("payload", F.when(~is_valid(), F.col("payload"))).drop(
        "item"
    )


def is_valid() -> Column:
    """Return a predicate matching decoded items that passed validation."""
    return F.col("reason").isNull()


def get_rejected_messages(decoded_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the invalid messages with their validation error and original payload."""
    return decoded_df.filter(~is_valid()).select(*key, "reason", "bad_field", "payload")
