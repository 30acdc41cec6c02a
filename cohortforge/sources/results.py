"""The output folder of a job: result tables, JSON documents and the issue log."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cohortforge.session import run_concurrently, new_scratch_path
from cohortforge.sources import files
from cohortforge.sources.stored import KeyedTable

ISSUE_LOG_PATH = "logs/etl_issues"

# Standard CSV that preserves whitespace, quotes and line breaks inside values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


@dataclass(frozen=True)
class ResultFolder:
    """A job's output folder. A rerun overwrites result tables and documents; the issue log is append-only."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def at(
        cls, spark: SparkSession, out_dir: str | None, job: str, format: str = "parquet"
    ) -> ResultFolder:
        """Return the result folder at ``out_dir``, defaulting to a new scratch path in the shared directory."""
        return cls(
            spark,
            out_dir.rstrip("/") if out_dir else new_scratch_path(spark, job),
            format,
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _runs(self) -> list[int]:
        paths = files.glob_paths(self.spark, self.path("runs/" + "[0-9]" * 6))
        return sorted(int(path.rpartition("/")[2]) for path in paths)

    def _run(self, run_id: int) -> ResultFolder:
        return replace(self, root=self.path(f"runs/{run_id:06d}"))

    def next_run(self) -> ResultFolder:
        """Return an unused folder for the next run. The run is committed once its ``run`` document is written."""
        return self._run(max(self._runs(), default=0) + 1)

    def latest_run(self) -> ResultFolder | None:
        """Return the folder of the latest committed run, or None if there is none."""
        return next(
            (
                run
                for run in map(self._run, reversed(self._runs()))
                if run.read_document("run")
            ),
            None,
        )

    def write_table(
        self, name: str, frame: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and read it back, so that the returned DataFrame isn't recomputed."""
        options = CSV_OPTIONS if self.format == "csv" else {}
        frame.write.save(
            self.path(name), self.format, "overwrite", partition_by, **options
        )
        return self.spark.read.load(
            self.path(name), self.format, frame.schema, **options
        )

    def write_tables(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        writes = (
            partial(self.write_table, name, frame) for name, frame in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_if_any(self, name: str, frame: DataFrame, row_count: int) -> None:
        """Write a table of ``row_count`` rows. An empty table is written only to clear a previous run's output."""
        if row_count or files.exists(self.spark, self.path(name)):
            self.write_table(name, frame)

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self.path(name),
            self.format,
            **(CSV_OPTIONS if self.format == "csv" else {}),
        )

    def keyed_table(
        self, name: str, key: str, schema: str, bucket: str = "0"
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key, schema, bucket)

    def replace_partitions(
        self, name: str, frame: DataFrame, partition_column: str
    ) -> DataFrame:
        """Overwrite only the Parquet partitions present in ``frame`` and return the full table."""
        writer = frame.write.partitionBy(partition_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(name), "overwrite")
        return (
            self.spark.read.schema(frame.schema)
            .parquet(self.path(name))
            .select(frame.columns)
        )

    def write_document(self, name: str, document: dict) -> None:
        files.write_json(self.spark, self.path(f"meta/{name}.json"), document)

    def read_document(self, name: str) -> dict | None:
        return files.read_json(self.spark, self.path(f"meta/{name}.json"))

    def log_issues(self, issues: DataFrame) -> None:
        """Append a report of at most one row per cleaning rule to the issue log."""
        entries = issues.select(current_timestamp().alias("logged_at"), "*")
        entries.coalesce(1).write.mode("append").parquet(self.path(ISSUE_LOG_PATH))
