"""Small synthetic corpora and reference implementations of the operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """id ids decoded score threshold rejected label toxic row salt node bucket fields key
    secrets fingerprint component_id number pool piece length shard slot draw stripe before count
    digest prints original language_hash part speaker group vector""".split()

LONG_TEXT = " ".join(f"word{n % 9973} é{n % 7}" for n in range(40_000))
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "One"),
    (5, "Twice the same row, with the same id."),
    (5, "Twice the same row, with the same id."),
    (6, "Twice the same row, with the same id."),
    (None, "A row that has no id at all."),
    (7, "Ünïcödé 中文 😀 <|endoftext|> it's here \x00 too"),
    (2**62, LONG_TEXT),
    (-8, "z" * 3000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create documents from ``(doc_id, text[, lang])``, padding with nulls and adding conflicting columns."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(create_df(spark, rows, schema))


def generate_text(seed: int, words: int = 60, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
