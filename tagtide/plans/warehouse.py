"""Jobs that write the warehouse tables. Each overwrites its table and returns the saved result."""

import logging
from collections.abc import Callable
from functools import partial, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.plans import models
from tagtide.session import run_concurrently
from tagtide.sources.inputs import read_input, read_tracked
from tagtide.sources.journal import Journal
from tagtide.sources.questions import read_dump, read_questions
from tagtide.sources.warehouse import published_path, read_table, save_table
from tagtide.sources.workspace import new_work_dir

log = logging.getLogger(__name__)

TableDefinitions = dict[str, Callable[..., DataFrame]]

# Tables in build order, with their dependencies. Those with the same dependencies run concurrently.
TABLE_DEPENDENCIES = {
    "all_questions_table": (),
    "language_by_month": ("all_questions_table",),
    "focus_language_by_day": ("all_questions_table",),
    "python_by_day": ("all_questions_table",),
    "volume_by_day": ("all_questions_table",),
    "questions_vs_pushes": ("language_by_month",),
}
SUCCESS_OUTCOMES = ("built", "kept")
HISTORY_COLUMNS = (
    "id",
    "title",
    "creation_date",
    "tags",
    "answer_count",
    "comment_count",
    "favorite_count",
    "score",
    "accepted_answer_id",
    "last_activity_date",
)


def history_bootstrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the public dump's questions from 2008 onwards into the history table."""
    return save_table(
        read_dump(spark, data_dir).select(*HISTORY_COLUMNS), work_dir, "history"
    )


def all_questions_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the union of history and the lake; a question that is in both appears twice."""
    return save_table(
        read_questions(spark, data_dir, work_dir), work_dir, "all_questions_table"
    )


def language_by_month(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count each tracked language's questions per month, the basis of all trend analysis."""
    counts = models.read_monthly_mentions(spark, data_dir, work_dir)
    table = save_table(counts, work_dir, "language_by_month")
    return table.orderBy("mois", F.desc("nombre_questions"), "langage")


def focus_language_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count daily questions per focus language since 2020, to show the impact of AI releases."""
    counts = models.daily_mentions(read_questions(spark, data_dir, work_dir))
    return save_table(counts, work_dir, "focus_language_by_day").orderBy(
        "jour", "langage"
    )


def python_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count Python questions per day since 2017, to see whether AI favoured the language."""
    counts = models.daily_mentions_of(read_questions(spark, data_dir, work_dir))
    return save_table(counts, work_dir, "python_by_day").orderBy("jour")


def volume_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count all questions per day since 2017, to track overall question volume."""
    counts = models.daily_volume(read_questions(spark, data_dir, work_dir))
    return save_table(counts, work_dir, "volume_by_day").orderBy("jour")


def questions_vs_pushes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each language's monthly question count with its monthly code pushes.

    This is a full outer join on month and language: unmatched rows have a null for the other measure.
    """
    comparison = models.compare_with_pushes(
        models.read_monthly_mentions(spark, data_dir, work_dir),
        read_input(spark, data_dir, "push_activity"),
    )
    return save_table(comparison, work_dir, "questions_vs_pushes").orderBy(
        "mois", "langage"
    )


def table_definitions(
    spark: SparkSession, data_dir: str, work_dir: str
) -> TableDefinitions:
    """Map each of the six tables to a function that builds it from its upstream tables."""
    tracked_languages = read_tracked(spark, data_dir)
    pushes = read_input(spark, data_dir, "push_activity")
    return {
        "all_questions_table": partial(read_questions, spark, data_dir, work_dir),
        "language_by_month": lambda questions: models.monthly_mentions(
            questions, tracked_languages
        ),
        "focus_language_by_day": models.daily_mentions,
        "python_by_day": models.daily_mentions_of,
        "volume_by_day": models.daily_volume,
        "questions_vs_pushes": lambda monthly: models.compare_with_pushes(
            monthly, pushes
        ),
    }


def refresh_tables(
    spark: SparkSession,
    definitions: TableDefinitions,
    work_dir: str,
    only_undone: bool = False,
) -> dict[str, DataFrame | Exception]:
    """Build tables from their saved dependencies, returning a DataFrame or exception per attempt.

    A failed table keeps its previous data and blocks only its downstream tables. Every outcome is
    recorded in the journal, and ``only_undone`` skips the tables that succeeded in the last build.
    """
    journal = _build_journal(spark, work_dir)
    results = {}
    last_build = journal.latest()
    succeeded = [
        name
        for name, outcome in last_build.get("outcomes", {}).items()
        if outcome in SUCCESS_OUTCOMES
    ]
    outcomes = {
        name: "kept" if only_undone and name in succeeded else "waiting"
        for name in TABLE_DEPENDENCIES
    }
    build_number = last_build.get("number", 0) + 1
    build_by_table = last_build.get("from_build", {})

    def try_build_table(name: str) -> None:
        if any(
            outcomes[dep] not in SUCCESS_OUTCOMES for dep in TABLE_DEPENDENCIES[name]
        ):
            outcomes[name] = "blocked"
            return
        try:
            inputs = [
                results.get(dep) or read_table(spark, work_dir, dep)
                for dep in TABLE_DEPENDENCIES[name]
            ]
            results[name] = save_table(definitions[name](*inputs), work_dir, name)
            outcomes[name], build_by_table[name] = "built", build_number
        except Exception as exc:
            log.error("build %d failed to write %s: %s", build_number, name, exc)
            results[name], outcomes[name] = exc, "failed"

    for _, table_group in groupby(TABLE_DEPENDENCIES, TABLE_DEPENDENCIES.get):
        if pending := [name for name in table_group if outcomes[name] == "waiting"]:
            run_concurrently(
                spark, *(partial(try_build_table, name) for name in pending)
            )
        journal.append(
            {"number": build_number, "outcomes": outcomes, "from_build": build_by_table}
        )
    return results


def _build_journal(spark: SparkSession, work_dir: str) -> Journal:
    return Journal(spark, f"{work_dir}/warehouse_builds")


def _raise_first_failure(results: dict[str, DataFrame | Exception]) -> None:
    for result in results.values():
        if isinstance(result, Exception):
            raise result


def summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, question total and date range."""

    def summarize_table(name: str, table: DataFrame) -> DataFrame:
        (date_column,) = {"jour", "mois", "creation_date"} & set(table.columns)
        question_count = (
            F.col("nombre_questions")
            if "nombre_questions" in table.columns
            else F.lit(1)
        )
        return table.select(
            F.lit(name).alias("model_name"),
            F.count("*").alias("row_count"),
            F.coalesce(F.sum(question_count), F.lit(0)).alias("question_total"),
            F.to_date(F.min(date_column)).alias("first_date"),
            F.to_date(F.max(date_column)).alias("last_date"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables, tables.values()))


def describe_last_build(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return each table's last build ``outcome`` and its published row and question counts."""
    build = _build_journal(spark, work_dir).latest()
    outcomes = pa.table(
        {
            "build_no": pa.array(
                [build["number"]] * len(TABLE_DEPENDENCIES), pa.int32()
            ),
            "model_name": list(TABLE_DEPENDENCIES),
            "outcome": list(map(build["outcomes"].get, TABLE_DEPENDENCIES)),
            "from_build": pa.array(
                map(build["from_build"].get, TABLE_DEPENDENCIES), pa.int32()
            ),
        }
    )
    published = [
        name for name in TABLE_DEPENDENCIES if published_path(spark, work_dir, name)
    ]
    table_stats = summarize_tables(
        {name: read_table(spark, work_dir, name) for name in published}
    )
    report = spark.createDataFrame(outcomes).join(table_stats, "model_name", "left")
    return report.select(*outcomes.column_names, "row_count", "question_total")


def warehouse_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build all six warehouse tables in dependency order and summarise what was written.

    If a table fails, its exception is raised after the tables that don't depend on it finish.
    """
    work_dir = work_dir or new_work_dir(spark)
    tables = refresh_tables(
        spark, table_definitions(spark, data_dir, work_dir), work_dir
    )
    _raise_first_failure(tables)
    return summarize_tables(tables)


def warehouse_retry(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Retry the tables that the last build did not complete, and report the status of all six."""
    definitions = table_definitions(spark, data_dir, work_dir)
    _raise_first_failure(refresh_tables(spark, definitions, work_dir, only_undone=True))
    return describe_last_build(spark, work_dir)
