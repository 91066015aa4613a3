"""Job state persisted between runs as small, sequentially numbered JSON files."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tagtide.sources import files


@dataclass(frozen=True)
class Journal:
    """A single-writer journal with entries written atomically to ``<path>/<number>.json``."""

    spark: SparkSession
    path: str

    def length(self) -> int:
        """Return the latest entry's sequence number, or 0 if the journal is empty."""
        names = files.list_names(self.spark, self.path)
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        if entry_number := self.length():
            return json.loads(
                files.read_text(self.spark, f"{self.path}/{entry_number}.json")
            )
        return {}

    def append(self, entry: dict) -> None:
        """Append ``entry`` with the next sequence number."""
        files.create_text(
            self.spark, f"{self.path}/{self.length() + 1}.json", json.dumps(entry)
        )
