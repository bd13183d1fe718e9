"""Parallel scan of many CSV files that may be stored xz-compressed.

Spark has no xz codec: writing raises and reading returns undecoded rows, so
archives are dispatched on their suffix. For every requested name the plain
file is used when present, else ``name.xz``; a name with neither is an
error, and an archive is never read beside its plain file.

* Existence is decided from one listing of the folders involved; the
  listing selects only paths, so no file content is read for it.
* Plain files go through Spark's CSV reader.
* Archives are read as ``binaryFile`` rows (one task per file) and decoded
  on executors by ``mapInArrow``: the xz stream is decompressed and parsed
  in bounded chunks with pyarrow, then bound to columns by header name.
  A corrupt archive fails its task and so the job.
"""

from __future__ import annotations

import io
import lzma
import posixpath
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from frayscope.sources.csv import cast_by_name, read_csv_text
from frayscope.sources.tables import EVENT_SCHEMA, INDICATOR_SCHEMA


def _normalize(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
            break
    return p


def list_files(spark: SparkSession, folders: list[str]) -> set[str]:
    """Paths of the files directly inside the folders (content not read)."""
    listing = spark.read.format("binaryFile").load(folders).select("path")
    return {_normalize(r["path"]) for r in listing.collect()}


def choose_files(spark: SparkSession, names: list[str]) -> tuple[list[str], list[str]]:
    """(plain files, archives) to read for the requested names."""
    folders = sorted({posixpath.dirname(n) for n in names})
    present = list_files(spark, folders)
    plain, archives, missing = [], [], []
    for n in names:
        key = _normalize(n)
        if key in present:
            plain.append(n)
        elif key + ".xz" in present:
            archives.append(n + ".xz")
        else:
            missing.append(n)
    if missing:
        raise FileNotFoundError(f"neither the file nor its .xz archive exists: {', '.join(missing[:5])}")
    return plain, archives


def _decode_archives(columns: list[str], block_size: int):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value for batch in batches for value in batch.column("content")):
            reader = pacsv.open_csv(
                lzma.open(io.BytesIO(content.as_py())),
                read_options=pacsv.ReadOptions(block_size=block_size),
                parse_options=pacsv.ParseOptions(newlines_in_values=True, double_quote=True),
                convert_options=pacsv.ConvertOptions(
                    column_types={c: pa.string() for c in columns},
                    strings_can_be_null=False,
                ),
            )
            names = reader.schema.names
            for rows in reader:
                absent = pa.nulls(rows.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(c) if c in names else absent for c in columns], columns)

    return decode


def read_archives_text(spark: SparkSession, archives: list[str], columns: list[str], block_size: int = 1 << 24) -> DataFrame:
    """All-text rows of xz-compressed header CSV files, columns by name."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    files = spark.read.format("binaryFile").load(archives).select("content")
    return files.mapInArrow(_decode_archives(columns, block_size), schema)


def scan_archives(spark: SparkSession, names: list[str], schema: StructType) -> DataFrame:
    """Rows of many CSV names, each read plain or from ``.xz``, with the columns of ``schema``."""
    plain, archives = choose_files(spark, names)
    parts = []
    if plain:
        parts.append(cast_by_name(read_csv_text(spark, plain), schema))
    if archives:
        parts.append(cast_by_name(read_archives_text(spark, archives, schema.fieldNames()), schema))
    if not parts:
        raise FileNotFoundError("no files were named")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def scan_event_archives(spark: SparkSession, names: list[str]) -> DataFrame:
    """The event log from many CSV names, each read plain or from ``.xz``."""
    return scan_archives(spark, names, EVENT_SCHEMA)


def scan_indicator_archives(spark: SparkSession, names: list[str]) -> DataFrame:
    """The indicator export from many CSV names, each read plain or from ``.xz``."""
    return scan_archives(spark, names, INDICATOR_SCHEMA)
