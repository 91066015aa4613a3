"""Parsing of raw API pages, whose ``body`` is ``{"items": [...], "has_more": ..., ...}``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import json_values as json
from tagtide.sources.question_json import FIELD_READERS, with_json_object

HTTP_OK = 200
PAGE_ORDER = ("page_id", "item_no")
REPLY_KEYS = ("items", "has_more", "quota_remaining")


def parse_pages(pages: DataFrame, fields: Iterable[str] = FIELD_READERS) -> DataFrame:
    """Add the parsed JSON body as ``reply`` and its array as ``items``; each is null if missing.

    Only the given ``fields`` are kept for each item.
    """
    parsed_df = with_json_object(pages, "reply", F.col("body"), REPLY_KEYS)
    return parsed_df.withColumn(
        "items", json.as_object_list(F.col("reply.items"), fields)
    )


def page_error_reason() -> Column:
    """Return the error reason for a parsed page, or null if the response is valid."""
    body = F.col("body")
    is_blank = body.isNull() | body.rlike(r"\A[ \t\r\n]*\z")
    return (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(
            F.col("reply").isNull(),
            F.when(is_blank, "blank_body").otherwise("not_json"),
        )
        .when(F.col("items").isNull(), "no_items")
    )


def explode_items(parsed_pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Explode to one row per item, with the page columns, ``item`` and a 1-based ``item_no``.

    With ``keep_empty_pages``, a page without items produces one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    return (
        parsed_pages.select("*", explode("items").alias("position", "item"))
        .withColumn("item_no", F.col("position") + 1)
        .drop("position", "items", "reply", "body")
    )


def page_items(pages: DataFrame, *fields: str) -> DataFrame:
    """Return the items of every page with an ``items`` array, regardless of HTTP status."""
    return explode_items(parse_pages(pages, fields))


def is_first_row_of_page() -> Column:
    """Return a predicate matching exactly one row per page in the ``explode_items`` output."""
    return F.coalesce(F.col("item_no") == 1, F.lit(True))


def pages_to_messages(pages: DataFrame, *columns: str) -> DataFrame:
    """Build one message per item: ``page_id``, ``columns``, ``item_no`` and a JSON ``payload``."""
    elements = F.arrays_zip(
        json.as_list(F.col("reply.items")).alias("value"),
        json.extract_raw_elements(F.col("body"), "items").alias("text"),
    )
    # A variant serializes 1.0 as 1, which would make an invalid item valid. Fall back to it only
    # for items whose raw JSON is not preserved: bare strings and nulls.
    value = F.col("element.value")
    text = F.col("element.text")
    has_raw_json = json.is_object(value) | (
        text.isNotNull() & json.as_string(value).isNull()
    )
    return (
        parse_pages(pages)
        .select(
            "page_id", *columns, F.posexplode(elements).alias("position", "element")
        )
        .select(
            "page_id",
            *columns,
            (F.col("position") + 1).alias("item_no"),
            F.when(has_raw_json, text)
            .otherwise(F.to_json(value))
            .cast("binary")
            .alias("payload"),
        )
    )
