"""Migrate a lake from the legacy layout to the one that all other jobs read."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import month_start
from tagtide.session import run_concurrently, temporary_settings
from tagtide.sources import legacy_lake, parquet

log = logging.getLogger(__name__)


class MigrationError(RuntimeError):
    """Raised when the migrated lake's rows don't exactly match the legacy lake's."""


def _fingerprint(df: DataFrame) -> str:
    checksum_expr = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    row_count, checksum = df.select(F.count("*"), checksum_expr).first()
    return f"{row_count} rows with checksum {checksum}"


def migrate_legacy_lake(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Copy a legacy lake, unifying its monthly and daily schemas and partitioning by month and day.

    The copy has the columns of ``lake_questions`` and can serve as that input table. It is read
    back and returned. ``new_path`` must not exist yet. Raises ``MigrationError`` if the copy's
    row count or content checksum differs from the legacy lake's.
    """
    with temporary_settings(spark, legacy_lake.READ_SETTINGS):
        source_df = legacy_lake.read_legacy_lake(spark, old_path).withColumns(
            {"mois": month_start("creation_date"), "jour": F.to_date("creation_date")}
        )
        parquet.write_parquet(source_df, new_path, ["mois", "jour"])
        migrated_df = parquet.read_parquet(spark, new_path, source_df.schema)
        expected, actual = run_concurrently(
            spark, lambda: _fingerprint(source_df), lambda: _fingerprint(migrated_df)
        )
    if actual != expected:
        raise MigrationError(f"{old_path} has {expected}, but {new_path} has {actual}")
    log.info("migrated %s to %s", actual, new_path)
    return migrated_df
