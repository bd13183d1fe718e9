"""Benchmark passages in training texts, found by spaced seeds, in Spark expressions only.

A seed is a fixed mask over a window of words that ignores some positions, so
two windows still hash alike when words at these positions were replaced. The
seeds of all documents are looked up among those of the benchmark items. At a
hit, the item is laid over the document at the same shift, and the item's words
that match there are noted. Matches at other shifts nearby are joined, for
inserted or lost words and for items that other text splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage, free_name, word_hashes

#: Word positions that each mask looks at; the others are free. Wherever 60 % of
#: ``SPAN`` or more words are in place, at least one mask fits somewhere.
MASKS = [(0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3)]
#: For items that are shorter than any mask.
SHORT_MASKS = [(0,), (0, 1)]
#: Items of fewer words must match whole.
SPAN = 9
#: Matches whose shifts differ by at most this many words belong together.
SLACK = 3
#: The same for stretches of at least ``STRETCH`` matching words.
REACH, STRETCH = 64, 5
#: So many words of an item, within a window of so many, are a quote of it.
QUOTE, QUOTE_WINDOW = 13, 16
#: Rows up to which a join side is sent to every task.
SMALL_ROWS = 1_000_000


def _seeds(masks: list[tuple[int, ...]]) -> Column:
    """Hashes of the masked ``words`` from position ``at`` on; null where a mask passes the end."""
    return F.array(*[
        F.when(F.col("at") + mask[-1] < F.size("words"), F.xxhash64(F.lit(str(mask)), *[F.get("words", F.col("at") + k) for k in mask])) for mask in masks
    ])


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a stored table that was counted to be small; a larger one is shuffled."""
    return F.broadcast(df) if rows <= SMALL_ROWS else df


def _matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, version, item_id, n_words, shift`` of every hit, and the ``places`` of the item's words that match there."""
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = cut_lineage(items.withColumn("item", F.monotonically_increasing_id()))
    short = [m for m in SHORT_MASKS if not items.where(F.size("words") == len(m)).isEmpty()]
    placed = items.select("item", "words", F.posexplode("words").alias("at", "word"))
    seeds = F.when(F.size("words") > len(SHORT_MASKS), _seeds(MASKS)).otherwise(F.filter(_seeds(SHORT_MASKS), lambda s: s.isNotNull()))
    item_seeds = placed.select("item", F.size("words").alias("n_words"), F.col("at").alias("item_at"), F.explode(seeds).alias("seed")).where("seed is not null")
    item_seeds = cut_lineage(item_seeds)
    # A large benchmark is searched in parts that fit into every task.
    parts = max(1, -(-item_seeds.count() // SMALL_ROWS))

    hashed = docs.select("doc_id", F.xxhash64("text").alias("version"), word_hashes(F.col("text")).alias("words"))
    windows = hashed.select("doc_id", "version", "words", F.posexplode("words").alias("at", "word"))
    windows = windows.select("doc_id", "version", "words", "at", F.explode(_seeds(MASKS + short)).alias("seed"))
    shift = F.col("at") - F.col("item_at")

    def search(part: int) -> DataFrame:
        def own(df: DataFrame) -> DataFrame:
            return F.broadcast(df.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part))

        hits = windows.join(own(item_seeds), "seed").select(
            "doc_id", "version", "item", "n_words", shift.alias("shift"),
            F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("n_words") + F.least(shift, F.lit(0))).alias("beside"),
        )
        return hits.join(own(items.select("item", "item_id", "words")), "item")

    places = F.filter(F.sequence(F.lit(0), F.col("n_words") - 1), lambda k: F.get("beside", k + F.least("shift", F.lit(0))) == F.get("words", k))
    return reduce(DataFrame.unionByName, map(search, range(parts))).select("doc_id", "version", "item", "item_id", "n_words", "shift", places.alias("places"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.6) -> DataFrame:
    """Documents that hold ``min_share`` (0.6 or more) of an item's words in place, or quote it.

    One row per document and item: ``doc_id, item_id, n_words`` (of the item),
    ``n_matched``. A quote is ``QUOTE`` words of the item in place within
    ``QUOTE_WINDOW``, however long the item is. Items of fewer than ``SPAN``
    words must match whole. Null and empty texts match nothing. Rows with equal
    id and text count once.
    """
    key = ["doc_id", "version", "item", "item_id", "n_words"]
    # Regions overlap by half, so that shifts within reach meet in one.
    region = F.floor(F.col("shift") / REACH)
    matches = _matches(docs, benchmark).where((F.col("n_words") >= SPAN) | (F.size("places") == F.col("n_words")))
    regions = matches.select("*", F.explode(F.array(region, region + 1)).alias("region"))
    grouped = regions.groupBy(*key, "region").agg(F.collect_set(F.struct("shift", "places")).alias("found"))

    def joined(found: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(found, lambda f: f["places"])))

    near = F.transform("found", lambda f: joined(F.filter("found", lambda g: F.abs(g["shift"] - f["shift"]) <= SLACK)))
    stretches = joined(F.filter("found", lambda f: F.size(f["places"]) >= STRETCH))
    unions = grouped.select(*key, F.explode(F.array_distinct(F.concat(near, F.array(stretches)))).alias("places"))
    unions = unions.select(*key, F.size("places").alias("n_matched"), F.array_sort("places").alias("places"))
    quoted = F.exists(F.sequence(F.lit(0), F.size("places")), lambda k: F.get("places", k + QUOTE - 1) - F.get("places", k) < QUOTE_WINDOW)
    enough = (F.col("n_matched") >= min_share * F.col("n_words")) | quoted
    return unions.where(enough).groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("n_matched").alias("n_matched"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage; their columns stay as they are."""
    found = cut_lineage(find_benchmark_passages(docs, benchmark).select("doc_id").distinct())
    found_id = free_name(docs, "found_id")
    found = found.withColumnRenamed("doc_id", found_id)
    return docs.join(_small(found, found.count()), F.col("doc_id").eqNullSafe(F.col(found_id)), "left_anti")
