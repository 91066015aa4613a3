"""Sharding by weighted rendezvous hashing, using only Spark SQL expressions.

For each record, every shard gets an exponentially distributed score, derived from a hash of the
record key and shard id, with the shard weight as the rate. The lowest-scoring shard is selected.
Records are therefore distributed in proportion to the weights, and adding, removing or
reweighting a shard only moves records into or out of that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.tasks import unique_column_name
from tagtide.operators.parallelism import get_shuffle_partitions

ROWS_PER_FILE = 100_000


def rendezvous_shard(key: Column | str, shards: int | Mapping[int, float]) -> Column:
    """Return the shard id for a key, given a count of equal shards or an id-to-weight mapping.

    The key is hashed as a string, so widening its type doesn't change the assignment. Null is
    treated as a regular key. Shards with zero weight receive no records.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    active_shards_sql = ", ".join(
        f"named_struct('shard', {int(shard)}, 'weight', {float(weight)!r}D)"
        for shard, weight in weights.items()
        if weight
    )
    key_string = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(entry: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_string, entry.shard), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.log(uniform) / entry.weight).alias("time"), entry.shard.alias("shard")
        )

    return F.array_min(
        F.transform(F.expr(f"array({active_shards_sql})"), score_shard)
    ).shard


def with_slots(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index per ``shard``, in pseudorandom order.

    Rows are ordered by a hash of the ``identity`` columns, so the result is independent of input
    partitioning; rows with equal values in them get adjacent slots. Each shard is split into
    hash-range buckets that are numbered separately, so no task sorts an entire shard.
    """
    hash_column, bucket_column, offset_column = (
        unique_column_name(df, name) for name in ("draw", "stripe", "before")
    )
    bucket_bits = get_shuffle_partitions(df).bit_length()
    identity_strings = [F.col(name).cast("string") for name in identity]
    bucketed = df.withColumn(
        hash_column, F.xxhash64(F.lit("slot"), *identity_strings)
    ).withColumn(bucket_column, F.shiftright(hash_column, 64 - bucket_bits))
    shard_window = Window.partitionBy("shard").orderBy(bucket_column)
    bucket_offsets = (
        bucketed.groupBy("shard", bucket_column)
        .count()
        .select(
            "shard",
            bucket_column,
            (F.sum("count").over(shard_window) - F.col("count")).alias(offset_column),
        )
    )
    bucket_window = Window.partitionBy("shard", bucket_column).orderBy(
        hash_column, *identity
    )
    numbered = bucketed.withColumn("slot", F.row_number().over(bucket_window) - 1)
    slotted = numbered.join(bucket_offsets, ["shard", bucket_column]).withColumn(
        "slot", F.col("slot") + F.col(offset_column)
    )
    return slotted.select(
        *(f"`{name}`" for name in numbered.drop(hash_column, bucket_column).columns)
    )


def assign_shards(
    df: DataFrame,
    shards: int | Mapping[int, float],
    key_column: str = "doc_id",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same key, including null, go to the same shard. For skewed keys, pass columns
    that distinguish the rows as ``identity`` to spread them across tasks. Duplicate rows each get
    their own slot. Other columns are preserved, and empty input returns an empty result.
    """
    sharded = df.withColumn("shard", rendezvous_shard(key_column, shards))
    return with_slots(sharded, [key_column, *identity])


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a new Parquet dataset with one slot-ordered file per ``shard=N/block=M`` partition."""
    block_column = unique_column_name(sharded, "block")
    (
        sharded.withColumn(block_column, F.floor(F.col("slot") / rows_per_file))
        .repartition("shard", block_column)
        .sortWithinPartitions("shard", block_column, "slot")
        .write.partitionBy("shard", block_column)
        .parquet(path)
    )
