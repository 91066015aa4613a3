"""Increase parallelism for inputs that are small on disk but CPU-heavy, like JSON or free text."""

from pyspark.sql import DataFrame

MAX_TASKS_PER_SPLIT = 8


def repartition_small_scan(
    df: DataFrame, scan_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a freshly read DataFrame if its scan uses at most half of the cores.

    A large table already has enough input splits, so it is never shuffled. A streaming DataFrame
    doesn't expose its splits; pass a batch read of the same files as ``scan_df``.
    """
    num_splits = (df if scan_df is None else scan_df).rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 0 < num_splits <= num_cores // 2:
        return df.repartition(min(num_cores, num_splits * MAX_TASKS_PER_SPLIT))
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
