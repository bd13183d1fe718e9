"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscope.sources.storage import storage_root

#: ASCII white space: space and \t \n \v \f \r.
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, computed once and stored in the shared checkpoint folder.

    The folder is the session's ``spark.checkpoint.dir``, or one in the
    warehouse for a session without it.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def text_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; words are what ASCII white space separates."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def word_hashes(text: Column) -> Column:
    """64-bit hashes of the words of a text."""
    return F.transform(text_words(text), lambda word: F.xxhash64(word))
