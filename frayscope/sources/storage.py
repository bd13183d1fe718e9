"""Where jobs keep the tables, models and checkpoints they write.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to ``spark.sql.warehouse.dir``), never
under a machine-local temporary folder. Each data folder gets its own
sub-folder, so jobs over different inputs never overwrite each other.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_ROOT_NAME = "frayscope"


def storage_root(spark: SparkSession) -> str:
    """The shared folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{_ROOT_NAME}"


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one job's output over one data folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return "/".join([storage_root(spark), tag, *parts])


def files_state(spark: SparkSession, *paths: str) -> str | None:
    """A short text that changes with the names, sizes or times of the files
    under the paths; None when a path is missing. No file content is read."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    except AnalysisException:
        return None
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{count}/{total}"
