"""A result table partitioned by calendar period and updated incrementally with each batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.lookup import keep_listed
from tagtide.sources import parquet
from tagtide.sources.batch_log import log_batch


@dataclass(frozen=True)
class IncrementalTable:
    """A single-writer table at ``<path>/table``, partitioned by the date column ``period``.

    Each batch's rows are logged in ``<path>/log``. ``derive`` recomputes the affected partitions
    from all of their logged rows. Both writes overwrite the output of any previous attempt, so
    replaying the latest batch is idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    period: str
    derive: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return parquet.read_if_present(self.spark, f"{self.path}/table", self.schema)

    def read_periods(self, periods: DataFrame) -> DataFrame:
        """Read the current rows for the given periods, including the partition column."""
        schema = f"{self.schema}, {self.period} date"
        df = parquet.read_if_present(self.spark, f"{self.path}/table", schema)
        return keep_listed(df, periods)

    def apply(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch, overwrite only the affected partitions, and return their periods."""
        batch = log_batch(batch_df, f"{self.path}/log", batch_id, self.period)
        if batch.row_count:
            updated_df = self.derive(batch.rows.unionByName(batch.earlier_rows))
            parquet.replace_partitions(updated_df, f"{self.path}/table", [self.period])
        return batch.rows.select(self.period).distinct()
