"""One job per corpus operator, over the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frayscope.llm import byte_bpe, decontamination, hard_negatives, jaccard, language_model, line_dedup, page_text, quality, secret_scan, sentence_pieces, sharding, whitening
from frayscope.llm.common import table
from frayscope.llm.vectors import grid_vector, usable


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of their decoding."""
    return byte_bpe.token_digests(table(spark, data_dir, "documents"), byte_bpe.read_ranks(tokenizer_file()))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    return quality.judge_documents(docs, quality.fit_quality(docs, table(spark, data_dir, "labels")), keep=["doc_id"])


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    return secret_scan.secret_digests(table(spark, data_dir, "documents"))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, data_dir, "documents"), shards=8).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the words that match."""
    return decontamination.find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def group_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of similar documents."""
    return jaccard.similar_groups(table(spark, data_dir, "documents"))


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because an earlier one holds them."""
    return line_dedup.line_digests(table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return page_text.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, beside that of a word-frequency base."""
    return language_model.score_documents(table(spark, data_dir, "documents"), byte_bpe.read_ranks(tokenizer_file()))


def piece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's SentencePiece ids and of their decoding."""
    vocabulary = sentence_pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.digest_documents(table(spark, data_dir, "documents"), vocabulary)


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened coordinates of every usable embedding."""
    return whitening.whiten_embeddings(table(spark, data_dir, "embeddings"))


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh is taken for
    mislabelled by one class, so that near rows of other labels exist."""
    vectors = table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.select("vec_id", label.alias("label"), grid_vector(F.col("embedding")).alias("x")), F.col("vec_id") % 50 == 0)
