"""Tokenization of question titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HTML_ENTITY = r"&#?\w+;"
# Unicode letters, digits and underscores, plus trailing + or # to distinguish c++ and c# from c.
WORD = r"(?U)\w+[+#]*"
# Special token that can't match a word. Models add it to every text to avoid empty vectors.
ANY_TEXT = "<any>"


def words(text: Column | str) -> Column:
    """Tokenize the full text into distinct lowercase words, minus HTML entities; null gives ``[]``."""
    text = F.coalesce(text, F.lit(""))
    cleaned = F.when(
        text.contains("&"), F.regexp_replace(text, HTML_ENTITY, " ")
    ).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(cleaned), F.lit(WORD), 0))
