"""Versioned Parquet tables that stay readable if a write is interrupted.

Each rewrite goes to a new version folder, and readers switch to it once it is complete. Nothing is
deleted, so expiring old versions is left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.lookup import anti_join
from tagtide.sources import files, parquet


def current_version(spark: SparkSession, path: str) -> int:
    """Return the latest fully written version under ``path``, or 0 if there is none."""
    for version in sorted(map(int, files.list_names(spark, path)), reverse=True):
        if parquet.is_complete(spark, f"{path}/{version}"):
            return version
    return 0


@dataclass(frozen=True)
class VersionedTable:
    """A keyed table that supports a single writer at a time.

    ``<path>/copies/<version>`` holds a full snapshot and ``<path>/inserts/<version>`` the rows
    inserted since. Version 0 uses the files at ``seed_path`` as its snapshot, so a large existing
    table can be adopted without rewriting it. The seed is read-only.
    """

    spark: SparkSession
    path: str
    schema: str
    seed_path: str | None = None

    def version(self) -> int:
        """Return the current version, which is the number of completed rewrites."""
        return current_version(self.spark, f"{self.path}/copies")

    def locate(self) -> tuple[str, str]:
        """Return the paths of the latest snapshot and its inserts; either may not exist."""
        version = self.version()
        is_seed = version == 0 and self.seed_path is not None
        snapshot_path = self.seed_path if is_seed else f"{self.path}/copies/{version}"
        return snapshot_path, f"{self.path}/inserts/{version}"

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all current rows using ``schema``, which defaults to the table's schema."""
        (snapshot_path, inserts_path), schema = self.locate(), schema or self.schema
        return parquet.read_if_present(self.spark, snapshot_path, schema).unionByName(
            parquet.read_if_present(
                self.spark, inserts_path, schema, recursiveFileLookup=True
            )
        )

    def insert_absent(self, df: DataFrame, key: Sequence[str]) -> int:
        """Insert rows with new keys and return their count. Keys must be unique within ``df``."""
        _, inserts_path = self.locate()
        new_df = self._lay_out(anti_join(df, self.read(), key))
        # Write to a unique folder to avoid committing files left over from a failed write.
        return parquet.write_parquet(
            new_df, f"{inserts_path}/{uuid4().hex}", measure=F.count("*")
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df`` on ``key`` by rewriting the table, and read it back."""
        return self.rewrite(
            self.read().join(df, list(key), "left_anti").unionByName(df)
        )

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may derive from this table, as the next version and read it back."""
        path = f"{self.path}/copies/{self.version() + 1}"
        return parquet.replace_table(self._lay_out(df), path).select(df.columns)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing. Subclasses may sort them and add helper columns."""
        return df
