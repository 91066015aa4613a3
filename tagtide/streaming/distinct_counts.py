"""Exact streaming distinct counts that include arbitrarily late data.

A watermark cannot bound these counts, so Spark's state store would have to keep every key on the
executors indefinitely. Keys are written to a Parquet log instead, and each batch is deduplicated
only against the logged keys for the days it affects.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.lookup import anti_join
from tagtide.sources.batch_log import log_batch
from tagtide.streaming.runner import run_available_now, build_foreach_batch_sink


def run_distinct_count(
    stream: DataFrame,
    item_col: str,
    apply_increments: Callable[[DataFrame, int], None],
    job_dir: str,
) -> None:
    """Count distinct values of ``item_col``, grouped by the stream's other columns.

    The grouping columns must include ``jour`` and be non-null. ``apply_increments`` receives them
    with a ``new_items`` count, plus the batch id. A retried batch produces the same counts.
    """
    group_cols = [name for name in stream.columns if name != item_col]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = log_batch(batch_df.distinct(), f"{job_dir}/seen", batch_id, "jour")
        new_keys = anti_join(batch.rows, batch.earlier_rows, stream.columns)
        apply_increments(
            new_keys.groupBy(group_cols).agg(F.count("*").alias("new_items")), batch_id
        )

    run_available_now(
        stream.sparkSession,
        build_foreach_batch_sink(stream, process_batch, f"{job_dir}/checkpoint"),
    )


def run_sliding_distinct_count(
    stream: DataFrame,
    item_col: str,
    window_hours: int,
    slide_hours: int,
    apply_increments: Callable[[DataFrame, int], None],
    job_dir: str,
) -> None:
    """Like ``run_distinct_count``, but per ``window_start`` of sliding windows over ``moment``.

    The window duration must be a multiple of the slide duration. Each key is logged and shuffled
    once per slide interval, and only then expanded into its overlapping windows.
    """
    group_cols = [name for name in stream.columns if name not in (item_col, "moment")]
    window = f"{window_hours} hours"
    slide = f"{slide_hours} hours"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        margin_days = math.ceil(window_hours / 24)
        batch = log_batch(
            batch_df.distinct(), f"{job_dir}/seen", batch_id, "jour", margin_days
        )
        seen_keys = batch.earlier_rows.join(
            batch.rows, [*group_cols, item_col], "left_semi"
        )
        new_keys = (
            batch.rows.withColumn("is_new", F.lit(True))
            .unionByName(seen_keys.withColumn("is_new", F.lit(False)))
            .repartition(*group_cols, item_col)
            .withColumn("window_start", F.window("moment", window, slide).start)
            .groupBy("window_start", *group_cols, item_col)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
        )
        apply_increments(
            new_keys.groupBy("window_start", *group_cols).agg(
                F.count("*").alias("new_items")
            ),
            batch_id,
        )

    bucketed = stream.withColumn("moment", F.window("moment", slide).start)
    dated = bucketed.withColumn("jour", F.to_date("moment"))
    run_available_now(
        stream.sparkSession,
        build_foreach_batch_sink(dated, process_batch, f"{job_dir}/checkpoint"),
    )
