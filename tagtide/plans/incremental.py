"""Incrementally update the monthly language counts from changed lake files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.operators.lookup import keep_listed
from tagtide.operators.tagging import count_mentions
from tagtide.plans.models import monthly_mentions
from tagtide.sources.inputs import read_tracked
from tagtide.sources.lake import Lake, export_key, open_lake
from tagtide.sources.parquet import read_if_present, replace_partitions
from tagtide.sources.questions import read_history
from tagtide.sources.schemas import MONTHLY_FILE
from tagtide.sources.versioned_table import VersionedTable
from tagtide.sources.workspace import materialize, materialize_and_measure, new_work_dir

# The unit of incremental processing: either a file's monthly-export rows or its remaining rows.
LEDGER_KEY_COLUMNS = ["source", "is_monthly"]
MONTHLY_COUNT_SCHEMA = (
    "mois date, langage string, nombre_questions bigint, added bigint"
)
LEDGER_ENTRY_SCHEMA = (
    f"source string, is_monthly boolean, export string, {MONTHLY_COUNT_SCHEMA}"
)
MEASURES = ("nombre_questions", "added")
# Change status of a ledger entry during an update.
NEW, KEPT, GONE = "new", "kept", "gone"
# Maximum number of new files to list explicitly in the scan so that all others are pruned.
MAX_EXPLICIT_PATHS = 20_000


class MonthlyCounts:
    """Counts partitioned by month, with a ledger of each lake file's contribution.

    History is recorded in the ledger with a null source. The ledger is written last, so a retry
    after an interruption detects the same changes and overwrites the same partitions.
    """

    def __init__(self, spark: SparkSession, path: str, tracked: DataFrame) -> None:
        self._spark = spark
        self._table_path = f"{path}/table"
        self._tracked = tracked
        self.ledger = VersionedTable(spark, f"{path}/ledger", LEDGER_ENTRY_SCHEMA)

    def read(self) -> DataFrame:
        """Return the counts for each month and language with at least one mention."""
        counts = read_if_present(self._spark, self._table_path, MONTHLY_COUNT_SCHEMA)
        return counts.filter(F.col("nombre_questions") > 0)

    def build(self, history: DataFrame, lake: Lake) -> None:
        """Initialize the counts from history and the lake's monthly exports, if not yet built."""
        if self.ledger.version() == 0:
            keys = lake.list_files().select("source", F.lit(True).alias("is_monthly"))
            entries = self._count(lake, materialize(keys)).unionByName(
                monthly_mentions(history, self._tracked), allowMissingColumns=True
            )
            zero = F.lit(0).cast("bigint")
            self._apply(entries.withColumns({"added": zero, "status": F.lit(NEW)}))

    def update(self, lake: Lake) -> None:
        """Add counts for new files and retract those for removed data. Reads only new files."""
        previous = self.ledger.read().withColumn("is_known", F.lit(True))
        current = lake.list_files().withColumn(
            "is_monthly", F.explode(F.lit([True, False]))
        )
        is_in_lake = ~F.array_contains("hidden", export_key())
        status = (
            F.when(F.col("is_known").isNull(), NEW)
            .when(is_in_lake | F.col("source").isNull(), KEPT)
            .otherwise(GONE)
        )
        diff, change_count = materialize_and_measure(
            previous.join(current, LEDGER_KEY_COLUMNS, "full_outer")
            .withColumn("status", status)
            .drop("hidden"),
            F.count_if(F.col("status") != KEPT),
        )
        if change_count:
            new = self._count(
                lake,
                diff.filter(F.col("status") == NEW).select(
                    *LEDGER_KEY_COLUMNS, "status"
                ),
            )
            self._apply(
                diff.filter(F.col("status") != NEW).select(new.columns).union(new)
            )

    def _count(self, lake: Lake, keys: DataFrame) -> DataFrame:
        """Build ledger entries for ``keys``, plus a null-month row marking each as processed."""
        rows = keep_listed(
            lake.read(), keys.select("source").distinct(), MAX_EXPLICIT_PATHS
        )
        is_monthly = (F.col("file_name") == MONTHLY_FILE).alias("is_monthly")
        counts = count_mentions(
            rows, self._tracked, "source", is_monthly, "mois", "export"
        )
        entries = keys.unionByName(
            counts.join(keys, LEDGER_KEY_COLUMNS), allowMissingColumns=True
        )
        return entries.withColumn("added", F.col("nombre_questions"))

    def _apply(self, entries: DataFrame) -> None:
        entries = materialize(entries)
        is_active = F.col("status") != GONE
        # Retracted entries count as 0, so a month with no remaining data is still overwritten.
        measures = [
            F.sum(F.when(is_active, F.col(name)).otherwise(0)).alias(name)
            for name in MEASURES
        ]
        changed_months = entries.filter(F.col("status") != KEPT).select("mois")
        grouped = entries.join(changed_months, "mois", "left_semi").groupBy(
            "mois", "langage"
        )
        replace_partitions(grouped.agg(*measures), self._table_path, ["mois"])
        self.ledger.rewrite(entries.filter(is_active).drop("status"))


def incremental_language_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the monthly language counts from new lake files instead of rebuilding them.

    The first run counts history and the monthly files. Every run then merges unprocessed files,
    including late-arriving data, and overwrites only the affected months. ``added`` is those
    files' contribution to the count. Files are identified by path, size and modification time, so
    a rewritten file is recounted. Counts for data removed from the lake are retracted.
    """
    work_dir = work_dir or new_work_dir(spark)
    path = f"{work_dir}/incremental_language_by_month"
    counts = MonthlyCounts(spark, path, read_tracked(spark, data_dir))
    lake = open_lake(spark, data_dir, work_dir)
    counts.build(read_history(spark, data_dir, work_dir), lake)
    counts.update(lake)
    return counts.read()
