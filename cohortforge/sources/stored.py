"""Versioned merge-on-read Parquet tables with upserts by key, whose cost scales with the affected buckets.

Parquet files are immutable, so each update writes a new directory with one part per affected bucket. A version is
committed only once its manifest, which lists every bucket's parts, has been written: an interrupted update is never
visible, and a replayed one is skipped. This module never deletes committed files, so old versions stay readable.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from cohortforge.operators.ordering import first_per_key
from cohortforge.session import create_local_df, struct_of
from cohortforge.sources import files

# A bucket with more parts than this is compacted to keep reads cheap.
MOST_CHANGE_SETS = 8
BUCKETS_SETTING = "spark.cohortforge.storedBuckets"
DEFAULT_BUCKETS = 8

# A directory relative to the table path, and its size in bytes.
Part = tuple[str, int]


def hash_bucket_sql(spark: SparkSession, value: str) -> str:
    """Return SQL that hashes the expression ``value`` into the number of buckets configured for new tables."""
    return f"pmod(hash({value}), {int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))})"


@dataclass(frozen=True)
class KeyedTable:
    """A table with at most one row per ``key``, which may be composite. Null is a valid key value.

    ``bucket`` is a SQL expression that derives an integer bucket ID from the key. It is fixed by the first write.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str
    bucket: str = "0"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self, version: int | None = None) -> dict:
        if version is None:
            paths = sorted(
                files.glob_paths(self.spark, f"{self.path}/manifests/*.json"),
                reverse=True,
            )
        else:
            paths = [self._manifest_path(version)]
        committed = filter(None, (files.read_json(self.spark, path) for path in paths))
        manifest = next(committed, {"version": -1, "bucket": self.bucket, "parts": {}})
        return manifest | {
            "parts": {
                int(bucket_id): parts for bucket_id, parts in manifest["parts"].items()
            }
        }

    def version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return self._manifest()["version"]

    def buckets(self) -> list[int]:
        return sorted(self._manifest()["parts"])

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the keys in ``rows``."""
        return [
            bucket_id
            for (bucket_id,) in rows.selectExpr(self._manifest()["bucket"])
            .distinct()
            .collect()
        ]

    def _scan(self, parts: list[Part]) -> DataFrame:
        schema = f"{self.schema}, deleted boolean, written bigint"
        if not parts:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{subdir}" for subdir, _ in parts)
        )

    def _latest(self, parts: list[Part]) -> DataFrame:
        return first_per_key(
            self._scan(parts), self.key.replace(" ", "").split(","), desc("written")
        )

    def read(
        self, buckets: Iterable[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of all or some buckets at ``version`` (default: latest). Later updates don't affect it."""
        parts_by_bucket = self._manifest(version)["parts"]
        selected = [
            parts_by_bucket[b]
            for b in (parts_by_bucket if buckets is None else buckets)
            if b in parts_by_bucket
        ]
        table = self._scan([parts[0] for parts in selected])
        if deltas := [part for parts in selected for part in parts[1:]]:
            delta_keys = self._scan(deltas).selectExpr(f"struct({self.key}) AS touched")
            table = table.join(
                delta_keys, expr(f"struct({self.key}) = touched"), "anti"
            ).union(self._latest(deltas))
        return table.where("NOT deleted").drop("deleted", "written")

    def written_at(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by ``version``."""
        return (
            self._scan(self._manifest(version)["written"])
            .where("NOT deleted")
            .drop("deleted", "written")
        )

    def _write(self, rows: DataFrame, bucket: str, subdir: str) -> dict[int, Part]:
        bucketed = rows.withColumn("bucket", expr(bucket)).hint("rebalance", "bucket")
        bucketed.write.parquet(f"{self.path}/{subdir}", "overwrite", "bucket")
        sizes = Counter()
        for path, size in files.sizes(
            self.spark, f"{self.path}/{subdir}/bucket=*/*.parquet"
        ).items():
            sizes[int(path.split("/")[-2].removeprefix("bucket="))] += size
        return {
            bucket_id: (f"{subdir}/bucket={bucket_id}", size)
            for bucket_id, size in sizes.items()
        }

    def _compacted(
        self, to_compact: dict[int, list[Part]], bucket: str, version: int
    ) -> dict[int, list[Part]]:
        """Compact each bucket's deltas. The base part is rewritten only once the deltas reach half its size."""
        retained = {
            bucket_id: (
                parts[:1]
                if 2 * sum(size for _, size in parts[1:]) < parts[0][1]
                else []
            )
            for bucket_id, parts in to_compact.items()
        }
        latest = self._latest(
            [
                part
                for b, parts in to_compact.items()
                for part in parts[len(retained[b]) :]
            ]
        )
        should_keep = ~col("deleted") | expr(bucket).isin(
            [b for b in retained if retained[b]]
        )
        merged = self._write(
            latest.where(should_keep), bucket, f"{version:010d}-merged"
        )
        return {
            b: [*parts, merged[b]] if b in merged else parts
            for b, parts in retained.items()
        }

    def _commit(self, rows: DataFrame, version: int, whole: bool) -> None:
        manifest = self._manifest()
        if version <= manifest["version"]:
            return
        bucket, parts = manifest["bucket"], {} if whole else manifest["parts"]
        flagged = (
            rows
            if "deleted" in rows.columns
            else rows.withColumn("deleted", lit(False))
        )
        typed = flagged.to(struct_of(f"{self.schema}, deleted boolean")).withColumn(
            "written", expr(f"{version}L")
        )
        new_parts = self._write(typed, bucket, f"{version:010d}-changes")
        parts |= {b: [*parts.get(b, []), part] for b, part in new_parts.items()}
        if to_compact := {
            b: parts[b] for b in new_parts if len(parts[b]) > MOST_CHANGE_SETS
        }:
            parts = {
                b: bucket_parts
                for b, bucket_parts in (
                    parts | self._compacted(to_compact, bucket, version)
                ).items()
                if bucket_parts
            }
        manifest = {
            "version": version,
            "bucket": bucket,
            "parts": parts,
            "written": list(new_parts.values()),
        }
        files.write_json(self.spark, self._manifest_path(version), manifest)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows`` as ``version``. No-op if the table is already at or past that version."""
        self._commit(rows, version, whole=True)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` as ``version``. No-op if the table is already at or past that version.

        An optional ``deleted`` column marks rows as tombstones for the keys to delete.
        """
        self._commit(rows, version, whole=False)
