"""Skew-resistant self-joins for data where one bucket may hold a large fraction of all rows."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.lookup import lookup

MIN_BLOCK_ROWS = 128
MAX_BLOCK_ROWS = 2048
TILE_KEY = ("bucket", "low_block", "high_block")


class TileBatch(NamedTuple):
    """A batch of complete, contiguous tiles. In tile ``n``, each row in ``starts[n]:left_ends[n]``
    is compared with the rows in ``right_starts[n]:ends[n]`` that come after it.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    left_ends: np.ndarray
    right_starts: np.ndarray
    ends: np.ndarray


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in TILE_KEY])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _to_tile_batch(rows: pa.RecordBatch) -> TileBatch:
    starts = _find_tile_starts(rows)
    ends = np.append(starts[1:], len(rows))
    block_ids = rows["block"].to_numpy()
    low_counts, high_counts = (
        np.add.reduceat(block_ids == rows[name].to_numpy(), starts)
        for name in TILE_KEY[1:]
    )
    return TileBatch(rows, starts, starts + low_counts, ends - high_counts, ends)


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[TileBatch]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _find_tile_starts(rows)[-1]
        pending = [rows[last_start:]]
        if last_start:
            yield _to_tile_batch(rows[:last_start])
    yield from map(_to_tile_batch, pending)


def compare_in_buckets(
    df: DataFrame,
    compare: Callable[[TileBatch], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Self-join rows with ``bucket`` and ``node`` columns on ``bucket``, without shuffling pairs.

    Large buckets are hash-partitioned into blocks of bounded size. Each pair of blocks, including
    a block with itself, forms a tile that any task can process, so each pair of rows in a bucket
    is compared in exactly one tile. ``compare`` reduces tiles to output rows.
    """
    # Block size scales with sqrt(bucket size), so replication and tile size grow equally slowly.
    block_rows = F.least(
        F.greatest(4 * F.sqrt("count"), F.lit(MIN_BLOCK_ROWS)), F.lit(MAX_BLOCK_ROWS)
    )
    large_buckets = (
        df.groupBy("bucket")
        .count()
        .select("bucket", F.ceil(F.col("count") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    tiled_df = (
        lookup(df, large_buckets, "bucket", "node")
        .fillna(1, "blocks")
        .withColumn("block", F.pmod(F.xxhash64("node", "bucket"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            yield from compare(tiles)

    sorted_df = tiled_df.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")
    return sorted_df.mapInArrow(compare_partition, output_schema)
