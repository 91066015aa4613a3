"""Quarantine invalid records unchanged, so that bad input never fails a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tagtide.sources.versioned_table import VersionedTable


def quarantine(rejected_df: DataFrame, path: str, key: Sequence[str]) -> VersionedTable:
    """Idempotently insert rejected records into the table at ``path``, deduplicated by ``key``."""
    table = VersionedTable(
        rejected_df.sparkSession, path, rejected_df.schema.simpleString()
    )
    table.insert_absent(rejected_df.dropDuplicates(list(key)), key)
    return table
