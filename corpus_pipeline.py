"""Cleaning a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept and the data folder, and returns a DataFrame;
``run`` applies them to the folder's ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from frayscope.llm import byte_bpe, decontamination, jaccard, line_dedup, quality
from frayscope.llm.common import table
from frayscope.llm.jobs import tokenizer_file
from frayscope.sources.storage import storage_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return quality.judge_documents(docs, model).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds."""
    return line_dedup.drop_shared_lines(docs).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return jaccard.drop_similar(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as token ids."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(tokenizer_file()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages, each written to the session's shared folder and read again by the next."""
    docs = table(spark, data_dir, "documents")
    folder = f"{storage_root(spark)}/corpus/{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
