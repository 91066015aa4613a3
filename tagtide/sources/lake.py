"""The question data lake: Parquet files partitioned by creation month."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.times import created_between, month_start
from tagtide.sources import parquet
from tagtide.sources.inputs import input_path, read_input
from tagtide.sources.journal import Journal
from tagtide.sources.schemas import (
    INPUT_TABLES,
    MONTHLY_FILE,
    QUESTION_SCHEMA,
    QUESTION_COLUMNS,
)

MONTHLY_EXPORT = "monthly"
COMPACTED_EXPORT = "compacted"
REPAIR_PREFIX = "repair-"
# ``folder_month`` and ``file_name`` identify a row's source export, ``copies`` is the number of
# identical rows that compaction merged into it, and ``run_day`` is the date of the scheduled run,
# if any, that wrote it.
PROVENANCE_COLUMNS = ("folder_month", "file_name", "copies", "run_day")
LAKE_ROW_SCHEMA = (
    f"{QUESTION_SCHEMA}, folder_month date, file_name string, copies bigint, run_day date, "
    "jour date, write string, mois date, export string"
)


class Folder(NamedTuple):
    """An immutable partition folder, identified by write ID, month and export."""

    write: str
    mois: str
    export: str

    @property
    def is_upkeep(self) -> bool:
        """Whether the folder was written by a maintenance job (repair or compaction)."""
        return self.export == COMPACTED_EXPORT or self.export.startswith(REPAIR_PREFIX)


class Written(NamedTuple):
    """The result of a write: the new folders, a DataFrame that reads them, and the row count."""

    folders: list[Folder]
    rows: DataFrame
    row_count: int


@dataclass
class LakeSnapshot:
    """The lake's folders and seed files as of version ``change``.

    ``seed_files`` maps each seed file to the version that discovered it. Files discovered at or
    before version ``taken_in`` are already ingested and are skipped. Seed rows are also excluded
    if their export has been ``replaced`` since the file was discovered.
    """

    change: int = 0
    folders: list[Folder] = field(default_factory=list)
    seed_files: dict[str, int] = field(default_factory=dict)
    replaced: dict[str, int] = field(default_factory=dict)
    taken_in: int = 0


def export_key() -> Column:
    """Return a lake row's ``<month>/<export>`` key."""
    return F.concat_ws("/", "mois", "export")


def file_identity() -> Column:
    """Identify a row's source file by its path, size and modification time."""
    modified = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified
    ).alias("source")


def with_export_columns(questions: DataFrame, export: Column) -> DataFrame:
    """Set the export's ``file_name``, and add ``folder_month`` if the column is missing."""
    suffixed_name = F.format_string("questions_%s.parquet", export)
    file_name = F.when(export == MONTHLY_EXPORT, MONTHLY_FILE).otherwise(suffixed_name)
    if "folder_month" not in questions.columns:
        questions = questions.withColumn("folder_month", month_start("creation_date"))
    return questions.withColumn("file_name", file_name)


def _export_name(file_name: Column) -> Column:
    name = F.regexp_extract(file_name, r"\Aquestions_([\w-]{1,64})\.parquet\z", 1)
    fallback = F.when(file_name == MONTHLY_FILE, MONTHLY_EXPORT).otherwise("other")
    return F.when(name != "", name).otherwise(fallback)


def _to_lake_rows(df: DataFrame, write_id: str, *extra_columns: Column) -> DataFrame:
    defaults = {"copies": "1L AS copies", "run_day": "date(NULL) AS run_day"}
    return df.select(
        *QUESTION_COLUMNS,
        *(
            name if name in df.columns else F.expr(defaults[name])
            for name in PROVENANCE_COLUMNS
        ),
        F.to_date("creation_date").alias("jour"),
        F.lit(write_id).alias("write"),
        month_start("creation_date").alias("mois"),
        _export_name(F.col("file_name")).alias("export"),
        *extra_columns,
    )


@dataclass(frozen=True)
class Lake:
    """A lake stored in ``<path>/data/write=<id>/mois=<first day of month>/export=<name>``.

    The export name is ``monthly``, a date, ``compacted`` or a repair name. Each update writes new
    folders for the affected months only, then commits a snapshot to ``<path>/contents``. Readers
    use the latest snapshot, so partial writes are never visible.

    ``seed_path`` holds earlier exports stored elsewhere. Its files, including late arrivals, are
    read as part of the lake until they are ingested or an export replaces their rows.
    """

    spark: SparkSession
    path: str
    seed_path: str | None = None

    def contents(self) -> LakeSnapshot:
        """Return the current snapshot, with its version incremented for the next commit.

        Files that the snapshot doesn't reference can be expired.
        """
        snapshot = LakeSnapshot(**self._journal().latest())
        snapshot.change += 1
        snapshot.folders = [Folder(*folder) for folder in snapshot.folders]
        seen = snapshot.seed_files
        snapshot.seed_files = {
            name: seen.get(name, snapshot.change) for name in self._seed_files()
        }
        return snapshot

    def read(self) -> DataFrame:
        """Read all rows, with each row's ``file_identity`` in the ``source`` column."""
        snapshot = self.contents()
        return reduce(
            DataFrame.union, self._read_seed(snapshot), self._read(snapshot.folders)
        )

    def read_month(self, month: date) -> DataFrame:
        """Read one month's partitions without listing the files of other months."""
        month_key = str(month.replace(day=1))
        return self._read(
            folder for folder in self.contents().folders if folder.mois == month_key
        )

    def list_files(self) -> DataFrame:
        """List each ``source`` file and its ``hidden`` export keys, without opening the files."""
        snapshot = self.contents()
        groups = [(self._paths(snapshot.folders), []), *self._seed_groups(snapshot)]
        listings = [
            self.spark.read.load(paths, "binaryFile").select(
                file_identity(), F.lit(excluded_keys).cast("array<string>")
            )
            for paths, excluded_keys in groups
            if paths
        ]
        empty_df = parquet.empty_table(
            self.spark, "source string, hidden array<string>"
        )
        return reduce(DataFrame.union, listings, empty_df)

    def export(
        self, questions: DataFrame, name: str, first_day: date, end_day: date
    ) -> Written:
        """Write a period's questions as the export ``name``.

        In each month written, the questions replace the period's rows from earlier exports of
        the same name, as well as any repaired or compacted rows with matching IDs.
        """
        snapshot = self.contents()
        written = self._write(with_export_columns(questions, F.lit(name)))
        if not (months := {folder.mois for folder in written.folders}):
            return written
        affected = [folder for folder in snapshot.folders if folder.mois in months]
        previous = [folder for folder in affected if folder.export == name]
        maintenance_folders = [folder for folder in affected if folder.is_upkeep]
        stale, rewritten = self._without(written.rows, maintenance_folders)

        bounds = (
            day
            for day in (first_day, end_day)
            if day.day > 1 and name == MONTHLY_EXPORT
        )
        if partial_months := sorted(
            months & {str(day.replace(day=1)) for day in bounds}
        ):
            old_df = reduce(
                DataFrame.union, self._read_seed(snapshot), self._read(previous)
            )
            is_partial = F.col("mois").isin(partial_months) & (F.col("export") == name)
            rewritten += self._write(
                old_df.filter(is_partial & ~created_between(first_day, end_day))
            ).folders

        snapshot.replaced |= {f"{month}/{name}": snapshot.change for month in months}
        self._commit(
            snapshot, added=written.folders + rewritten, removed=previous + stale
        )
        return written

    def add(self, df: DataFrame, replacing: DataFrame | None = None) -> Written:
        """Append rows and delete existing rows whose ``id`` is in ``replacing``.

        ``df`` must have the columns added by ``with_export_columns``.
        """
        self.take_in_seed()
        snapshot = self.contents()
        written = self._write(df)
        if written.folders:
            stale, rewritten = self._without(replacing, snapshot.folders)
            self._commit(snapshot, added=written.folders + rewritten, removed=stale)
        return written

    def take_in_seed(self) -> None:
        """Ingest new seed files into the month partitions."""
        snapshot = self.contents()
        if seed_dfs := self._read_seed(snapshot):
            snapshot.taken_in = snapshot.change
            self._commit(
                snapshot, added=self._write(reduce(DataFrame.union, seed_dfs)).folders
            )

    def compact(self) -> None:
        """Compact each month into one export, merging duplicate rows and summing ``copies``.

        Months with no new data since their last compaction are neither read nor written.
        """
        snapshot = self.contents()
        seed_dfs = self._read_seed(snapshot)
        months = {
            folder.mois
            for folder in snapshot.folders
            if folder.export != COMPACTED_EXPORT
        }
        for df in seed_dfs if snapshot.folders else []:
            months |= {
                str(month) for (month,) in df.select("mois").distinct().collect()
            }
        if months or seed_dfs:
            to_compact = [
                folder for folder in snapshot.folders if folder.mois in months
            ]
            compacted_df = (
                reduce(DataFrame.union, seed_dfs, self._read(to_compact))
                .groupBy("folder_month", *QUESTION_COLUMNS)
                .agg(F.sum("copies").alias("copies"))
            )
            snapshot.taken_in = snapshot.change
            written = self._write(
                with_export_columns(compacted_df, F.lit(COMPACTED_EXPORT))
            )
            self._commit(snapshot, added=written.folders, removed=to_compact)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/contents")

    def _commit(
        self, snapshot: LakeSnapshot, added: list, removed: Sequence[Folder] = ()
    ) -> None:
        snapshot.folders = sorted({*snapshot.folders, *added} - {*removed})
        self._journal().append(asdict(snapshot))

    def _write(self, df: DataFrame) -> Written:
        write_id = uuid4().hex
        keys, row_count = parquet.write_parquet(
            _to_lake_rows(df, write_id).drop("write"),
            f"{self.path}/data/write={write_id}",
            ["mois", "export"],
            measure=F.struct(F.collect_set(export_key()), F.count("*")),
        )
        folders = [Folder(write_id, *key.split("/")) for key in keys]
        return Written(folders, self._read(folders), row_count)

    def _without(
        self, ids: DataFrame | None, folders: list[Folder]
    ) -> tuple[list, list]:
        """Rewrite folders containing ``ids`` without those rows. Return the old and new folders."""
        if ids is None or not folders:
            return [], []
        matched_df = (
            self._read(folders).join(ids, "id", "left_semi").select(*Folder._fields)
        )
        stale = [Folder(*map(str, row)) for row in matched_df.distinct().collect()]
        remaining_df = self._read(stale).join(ids, "id", "left_anti")
        return stale, self._write(remaining_df).folders if stale else []

    def _paths(self, folders: Iterable[Folder]) -> list[str]:
        root = f"{self.path}/data"
        return [
            f"{root}/write={write_id}/mois={month}/export={name}"
            for write_id, month, name in folders
        ]

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        if paths := self._paths(folders):
            df = parquet.read_parquet(
                self.spark, paths, LAKE_ROW_SCHEMA, basePath=f"{self.path}/data"
            )
            return df.select("*", file_identity())
        return parquet.empty_table(self.spark, f"{LAKE_ROW_SCHEMA}, source string")

    def _scan_seed(self, paths: str | list[str]) -> DataFrame:
        return parquet.read_parquet(self.spark, paths, INPUT_TABLES["lake_questions"])

    def _seed_files(self) -> list[str]:
        """List seed files by relative path, so that the seed folder can be relocated."""
        if not self.seed_path:
            return []
        table_dir = f"/{self.seed_path.rpartition('/')[2]}"
        paths = parquet.file_paths(self._scan_seed(self.seed_path))
        return [path.rpartition(table_dir)[2] for path in paths]

    def _seed_groups(self, snapshot: LakeSnapshot) -> list[tuple[list[str], list[str]]]:
        """Group pending seed files by discovery version, with the export keys replaced since."""
        paths_by_version = defaultdict(list)
        for name, version in snapshot.seed_files.items():
            paths_by_version[version].append(self.seed_path + name)
        return [
            (
                paths,
                [
                    key
                    for key, version in snapshot.replaced.items()
                    if version >= first_seen
                ],
            )
            for first_seen, paths in paths_by_version.items()
            if first_seen > snapshot.taken_in
        ]

    def _read_seed(self, snapshot: LakeSnapshot) -> list[DataFrame]:
        return [
            _to_lake_rows(self._scan_seed(paths), "seed", file_identity()).filter(
                ~export_key().isin(excluded_keys)
            )
            for paths, excluded_keys in self._seed_groups(snapshot)
        ]


def open_lake(spark: SparkSession, data_dir: str, work_dir: str) -> Lake:
    """Open the lake in ``work_dir``, with ``lake_questions`` as its read-only seed."""
    return Lake(spark, f"{work_dir}/lake", input_path(data_dir, "lake_questions"))


def read_lake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the lake's questions, with the ``folder_month`` and ``file_name`` of their export."""
    if work_dir:
        return open_lake(spark, data_dir, work_dir).read()
    return read_input(spark, data_dir, "lake_questions")
