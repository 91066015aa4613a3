"""Reference SQL for validating the exact (non-approximate) jobs on small datasets.

Each query is stored in ``sql/<job name>.sql`` next to its job. The queries are written for DuckDB,
with the input tables as views, and favour readability over performance.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

PACKAGES = ("tagtide.plans", "tagtide.streaming")


def _statement_files() -> dict[str, Traversable]:
    return {
        entry.name.removesuffix(".sql"): entry
        for package in PACKAGES
        for entry in (files(package) / "sql").iterdir()
    }


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_statement_files())


def with_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the views in ``sources/shared_views.sql``."""
    views = (files("tagtide.sources") / "shared_views.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared views."""
    return with_shared_views(_statement_files()[job_name].read_text("utf-8"))
