"""Parsing and normalization of stored tag lists.

The canonical format is pipe-delimited: ``a|b``. Rows written by the legacy daily feed hold a
database array literal instead, such as ``{a,"c++"}``; this is called the brace format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def tag_pieces(tags: Column | str) -> Column:
    """Split on the pipe separator, keeping duplicates and empty strings."""
    return F.split(tags, r"\|")


def split_nonempty_tags(tags: Column | str) -> Column:
    """Split into nonempty tags, preserving order and duplicates."""
    return F.array_remove(tag_pieces(tags), "")


def join_tags(tag_list: Column | str) -> Column:
    """Serialize a tag array in the canonical format; an empty array becomes ``''``."""
    return F.array_join(tag_list, SEPARATOR)


def tag_set(tags: Column) -> Column:
    """Return a question's distinct tags, or null if ``tags`` is null or starts with a brace."""
    return F.when(~tags.startswith("{"), F.array_distinct(split_nonempty_tags(tags)))


def is_array_literal(tags: Column) -> Column:
    """Check whether the string is an array literal with both enclosing braces."""
    return tags.startswith("{") & tags.endswith("}")


def tag_form(tags: Column) -> Column:
    """Classify the tag string's format as ``missing``, ``brace`` or ``pipe``."""
    return (
        F.when(tags.isNull(), "missing")
        .when(is_array_literal(tags), "brace")
        .otherwise("pipe")
    )


def _unwrap_array_literal(tags: Column) -> Column:
    return F.replace(F.substring(tags, 2, F.length(tags) - 2), F.lit('"'))


def normalize_tags(tags: Column) -> Column:
    """Convert the brace format to the canonical format, leaving other values unchanged."""
    canonical = F.replace(_unwrap_array_literal(tags), F.lit(","), F.lit(SEPARATOR))
    return F.when(is_array_literal(tags), canonical).otherwise(tags)


def split_either_form(tags: Column) -> Column:
    """Split either format into nonempty tags, preserving order and duplicates."""
    brace_tags = F.when(
        is_array_literal(tags), F.split(_unwrap_array_literal(tags), ",")
    )
    return F.array_remove(brace_tags.otherwise(tag_pieces(tags)), "")
