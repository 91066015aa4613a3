"""Scoring for linear text models. Weights stay in a DataFrame to scale to any vocabulary size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.lookup import lookup

# Weights are summed as fixed-point integers so that predictions don't depend on summation order.
FIXED_POINT_SCALE = 1e9


def predict_class(
    texts: DataFrame, weights: DataFrame, default_weights: Sequence[float]
) -> DataFrame:
    """Replace each text's ``words`` with ``class_no``, the class with the highest total weight.

    The other columns form the row key. ``weights`` has ``word``, a 1-based ``class_no`` and
    ``weight``; a known word with no weight for a class uses that class's default. Ties go to the
    lowest class number, and a text with no in-vocabulary words gets 0.
    """
    key_cols = [name for name in texts.columns if name != "words"]
    classes = range(1, len(default_weights) + 1)
    weights_by_word = weights.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("class_no", "weight"))).alias(
            "weights"
        )
    )
    weight_exprs = [
        f"ceil({FIXED_POINT_SCALE}D * nvl(weights[{n}], {default_weights[n - 1]}D)) AS w{n}"
        for n in classes
    ]
    tokens = texts.select(*key_cols, F.explode_outer("words").alias("word"))
    return (
        lookup(
            tokens,
            weights_by_word.selectExpr("word", *weight_exprs),
            "word",
            key_cols[0],
        )
        .groupBy(key_cols)
        .agg(F.expr(f"array({', '.join(f'sum(w{n})' for n in classes)}) AS sums"))
        .selectExpr(
            *key_cols, "int(nvl(array_position(sums, array_max(sums)), 0)) AS class_no"
        )
    )
