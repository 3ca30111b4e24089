"""Output tables written by a single job run."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from valuesieve.sources.filesystem import SharedPath
from valuesieve.sources.table_folder import TableFolder
from valuesieve.workspace import output_folder

_REPORTS_DIR = "_reports"
_log = logging.getLogger(__name__)


class Outputs:
    """Named tables under ``out_dir``, or under a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, out_dir: str | None) -> None:
        self.spark = spark
        self.folder = output_folder(spark, out_dir)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(self, name: str, **layout: Any) -> TableFolder:
        """Return the table ``name``, passing the ``layout`` options to ``TableFolder``."""
        return TableFolder(self.spark, self.path(name), **layout)

    def publish(self, name: str, rows: DataFrame, **layout: Any) -> DataFrame:
        """Overwrite the table ``name`` with ``rows`` and return it as read back from storage."""
        return self.table(name, **layout).replace(rows)

    def seeded(self, name: str, seed_df: DataFrame, **layout: Any) -> TableFolder:
        """Return the table ``name``, initializing it with ``seed_df`` if it does not exist."""
        table = self.table(name, **layout)
        if not table.exists():
            table.replace(seed_df)
        return table

    def live_folders(self) -> dict[str, list[str]]:
        """Map each table name to the folders that hold its current files."""
        names = sorted(SharedPath(self.spark, self.folder).child_names())
        return {
            name: folders
            for name in names
            if (folders := self.table(name).live_writes())
        }

    def record(self, table_name: str, counts: Mapping[str, int]) -> None:
        """Log a build's counts for ``table_name`` and save them as a small JSON report."""
        report = json.dumps({"table": table_name, **counts})
        _log.info("Built %s", report)
        SharedPath(
            self.spark, self.path(f"{_REPORTS_DIR}/{time.time_ns()}.json")
        ).create_text(report)

    def last_report(self) -> dict[str, Any] | None:
        """Return the latest build report, or ``None`` if there is none."""
        names = SharedPath(self.spark, self.path(_REPORTS_DIR)).child_names()
        if latest := max(
            (name for name in names if name.endswith(".json")), default=None
        ):
            return json.loads(
                SharedPath(
                    self.spark, self.path(f"{_REPORTS_DIR}/{latest}")
                ).read_text()
            )
        return None
