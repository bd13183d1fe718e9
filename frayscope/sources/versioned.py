"""A Parquet table kept as numbered versions, for idempotent upserts.

A job that merges new rows into a stored table cannot overwrite the files it
is reading. Each merge therefore writes a new version folder and then records
the version with a small marker folder; readers use the latest committed
version. Writing a given version again overwrites only that folder, so a
retried micro-batch or a rerun gives the same result instead of a second copy.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A commit marker folder: c<12-digit version>.
_COMMIT = re.compile(r"/c(\d{12})/[^/]+$")


class VersionedTable:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.base}/commits"

    def _version_path(self, version: int) -> str:
        return f"{self.base}/v{version:012d}"

    def latest_version(self, below: int | None = None) -> int | None:
        """Latest committed version, or the latest strictly below ``below``.

        Commits are marker folders named by version, so this is one listing
        of file paths (no file content is read), however many versions exist.
        """
        try:
            listing = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .load(self._commits_path())
                .select("path")
                .collect()
            )
        except AnalysisException:
            return None
        versions = set()
        for row in listing:
            match = _COMMIT.search(row["path"])
            if match:
                versions.add(int(match.group(1)))
        if below is not None:
            versions = {v for v in versions if v < below}
        return max(versions) if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of a version (the latest committed one by default)."""
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self._version_path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a version (next by default) and commit it."""
        version = self._next_version() if version is None else version
        df.write.mode("overwrite").parquet(self._version_path(version))
        self._commit(version, self.spark.range(1).select(F.lit(version).cast("long").alias("version")))
        return version

    def _next_version(self) -> int:
        return (self.latest_version() or 0) + 1

    def _commit(self, version: int, content: DataFrame) -> None:
        content.coalesce(1).write.mode("overwrite").parquet(f"{self._commits_path()}/c{version:012d}")


class BucketedTable(VersionedTable):
    """A versioned table whose rows lie in buckets by the hash of their key.

    A merge reads and writes only the buckets that its batch touches, so a small
    batch costs little however large the table is. Its commit lists for every
    bucket the versions that hold it; readers and replays see whole versions.

    With ``layers``, a merge adds its batch to a bucket as a layer beside the
    stored ones, and readers combine them. Once a bucket has that many layers of
    one level, the next merge turns them into one of the level above. A row is then
    written again a few times in all, and not with every batch that touches its bucket.
    """

    def __init__(self, spark: SparkSession, base: str, key: str, buckets: int = 32, layers: int = 0):
        super().__init__(spark, base)
        self.key, self.buckets, self.layers = key, buckets, layers

    def _held_in(self, version: int | None) -> dict[int, dict[int, int]]:
        """Bucket -> versions of its rows, each with its level, as committed."""
        held: dict[int, dict[int, int]] = {}
        if version is not None:
            commit = self.spark.read.schema("bucket int, held_in long, level int").parquet(f"{self._commits_path()}/c{version:012d}")
            for row in commit.collect():
                held.setdefault(row["bucket"], {})[row["held_in"]] = row["level"] or 0
        return held

    def _read_buckets(self, held_in: dict[int, dict[int, int]]) -> DataFrame | None:
        paths = [f"{self._version_path(version)}/_bucket={bucket}" for bucket, versions in sorted(held_in.items()) for version in sorted(versions)]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self, version: int | None = None, combine: Callable[[DataFrame | None, DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """Rows of a version (the latest committed one by default); None without any.
        A table with layers needs the ``combine`` of its merges."""
        held_in = self._held_in(self.latest_version() if version is None else version)
        rows = self._read_buckets(held_in)
        if all(len(versions) == 1 for versions in held_in.values()):
            return rows
        if combine is None:
            raise ValueError("the table has layers: reading it needs the function that combines them")
        return combine(None, rows)

    def _replaced(self, versions: dict[int, int]) -> tuple[dict[int, int], int]:
        """The stored layers of a bucket that its next layer takes in, and the level of that layer."""
        if not self.layers:
            return versions, 0
        level, replaced = 0, {}
        while len(same := {v: at for v, at in versions.items() if at == level}) >= self.layers:
            replaced |= same
            level += 1
        return replaced, level

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame], version: int | None = None) -> int:
        """Write and commit ``combine(stored rows or None, batch)`` for the buckets
        that the batch touches. A given version is merged into the latest one
        below it, so merging a batch again gives the same table."""
        version = self._next_version() if version is None else version
        held_in = self._held_in(self.latest_version(below=version))
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        replaced = {}
        for (b,) in batch.select(bucket).distinct().collect():
            stored = held_in.get(b, {})
            replaced[b], level = self._replaced(stored)
            held_in[b] = {v: at for v, at in stored.items() if v not in replaced[b]} | {version: level}
        if replaced:
            merged = combine(self._read_buckets(replaced), batch)
            placed = merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket")
            placed.write.mode("overwrite").partitionBy("_bucket").parquet(self._version_path(version))
        rows = [(b, v, level) for b, versions in sorted(held_in.items()) for v, level in sorted(versions.items())]
        self._commit(version, self.spark.createDataFrame(rows, "bucket int, held_in long, level int"))
        return version
