"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.sources.inputs import input_path
from tagtide.sources.schemas import INPUT_TABLES
from tagtide.specifications import load_job_sql, with_shared_views

at = datetime.fromisoformat


def to_epoch_seconds(timestamp: str) -> int:
    return int(at(timestamp).replace(tzinfo=UTC).timestamp())


def question_object(
    question_id: int, created: str = "2026-06-17 10:00", **fields: object
) -> dict:
    """Build a complete question object in the API response format."""
    return {
        "question_id": question_id,
        "title": f"Question {question_id}",
        "creation_date": to_epoch_seconds(created),
        "tags": ["python"],
        "score": 0,
        "answer_count": 0,
        **fields,
    }


def question_row(
    question_id: int, created: str, tags: str | None = "python", **columns
) -> dict:
    """Build a row for any question table; lake rows default to their creation month's file."""
    return {
        "id": question_id,
        "creation_date": at(created),
        "tags": tags,
        "folder_month": at(created).date().replace(day=1),
        "file_name": "questions.parquet",
        **columns,
    }


def message_row(message_id: int, published_at: str, question: dict | bytes) -> tuple:
    payload = question if isinstance(question, bytes) else json.dumps(question).encode()
    return message_id, at(published_at), payload


def page_row(
    page_id: int, items: list, has_more: bool = False, **columns: object
) -> dict:
    return {
        "page_id": page_id,
        "run_id": 1,
        "run_at": at("2026-06-18"),
        "langage": "python",
        "page_no": 1,
        "fetched_at": at("2026-06-18"),
        "http_status": 200,
        "body": json.dumps({"items": items, "has_more": has_more}),
        **columns,
    }


def create_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_file(data_dir: Path | str, table: str, rows: Iterable[dict | Sequence]) -> None:
    """Append a Parquet file to an input table, filling missing columns with nulls."""
    table_dir = Path(input_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        create_arrow_table(rows, INPUT_TABLES[table]),
        table_dir / f"part-{part_number}.parquet",
    )


def write_inputs(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in INPUT_TABLES:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def sql_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(input_path(data_dir, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return sql_connection(data_dir).execute(with_shared_views(query)).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, with nulls first."""

    def sort_key(row: Sequence) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, data_dir: str, job_name: str) -> None:
    expected = sql_connection(data_dir).sql(load_job_sql(job_name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of non-hidden Parquet files under a directory."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    }


@contextmanager
def crash_at(target: str) -> Iterator[None]:
    """Patch ``target`` to raise an error and assert that the block fails with that error."""

    def simulate_crash(*args: object, **kwargs: object) -> None:
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(target, simulate_crash)
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its file scans. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
