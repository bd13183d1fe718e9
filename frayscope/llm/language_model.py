"""Scores of texts under a language model learned from the corpus.

The probability of a word, given those before it, is the mean of two estimates.
One is the causal self-attention model over the word's subword ids, with the
chance that the word ends there. The other is how often the word occurs in all
training documents of each language, weighted by how well each language explains
the words before it. A text is the product of its words and an end, so the
probabilities of all texts add up to at most one.

Every parameter of the attention model is estimated from all training documents,
whole, in partitions whose counts add up. That estimate starts from a model of some
passages, which only settles what each expert is about.

Word counts cover every training document. Those of the most common words, at
most ``COMMON_WORDS``, go to every task by language; counts of all others are
joined, and divide what the common words leave of each language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscope.llm import attention
from frayscope.llm.byte_bpe import SPLIT_PATTERN
from frayscope.llm.common import cut_lineage, text_words, word_hashes

#: A word is common when its share of all tokens is at least one in so many.
COMMON_WORDS = 2_000_000
START_PASSAGES, PASSAGE_WORDS = 4000, 512
#: Training words that a task learns from at least, if that leaves no core idle.
LEARNED_WORDS = 20_000_000
#: Groups of tokens whose counts are added up together.
TOKEN_GROUPS = 256
LANGUAGES = 8
#: Characters that are scored together.
CHUNK = 1_000_000
#: Distinct words that a task remembers.
KEPT_WORDS = 400_000
#: Counted as a word; the blank keeps it apart from real ones.
END_OF_TEXT = " end"
#: Seed of Spark's xxhash64.
SPARK_SEED = 42
#: Columns of ``Scorer.score``.
SCORES = pa.schema({
    "n_tokens": pa.int64(), "n_common": pa.int64(), "common_score": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64()), "gains": pa.list_(pa.float64())
})


def is_held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by the checksum of the id; a null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


@dataclass
class Scorer:
    """All that a task needs to score texts."""

    ranks: dict[bytes, int]
    model: attention.AttentionModel | None
    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def __post_init__(self) -> None:
        self.encoding = None

    def __getstate__(self) -> dict:
        kept = ("ranks", "model", "words", "counts", "totals")
        return {name: getattr(self, name) for name in kept} | {"encoding": None}

    def prepare(self) -> None:
        """Set up what is derived from the fields, and start an empty memory of words."""
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
            #: Model ids that begin a word or end a text; only the first subword of a word begins with a space.
            self.begins = np.zeros(max(self.ranks.values()) + 2, bool)
            self.begins[[attention.END, *(i + 1 for token, i in self.ranks.items() if token.startswith(b" "))]] = True
            self.by_language = self.counts / np.maximum(self.totals, 1)
            # What the common words leave of each language, for each occurrence of another word.
            others = max(self.totals.sum() - self.counts.sum(), 1)
            self.left = np.maximum(1 - self.by_language.sum(0), 0) * (self.totals > 0) / others
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.subwords, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.hashes, self.places = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.sequence([[]])

    def make_room(self) -> None:
        """Forget the remembered words once there are too many."""
        if self.encoding is None or len(self.lengths) > KEPT_WORDS:
            self.prepare()

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Model ids of the subwords of all words, one word after another."""
        spaced = [" " + w.decode("utf-8", "replace") for w in words]
        together = "".join(spaced)
        # White space of other scripts inside a word could join it with the next.
        plain = len(together.split()) == len(words)
        ids = self.encoding.encode_ordinary(together) if plain else chain.from_iterable(map(self.encoding.encode_ordinary, spaced))
        return np.fromiter(ids, np.int32) + 1

    def sequence(self, texts: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of all texts, each followed by an end (0), and where each text ends."""
        before = len(self.lengths)
        if not before:
            self.ids[b""]
        parts = [np.array([*map(self.ids.__getitem__, words), 0], np.int32) for words in texts]
        new = list(islice(self.ids, before, None))
        subwords, names = self.spell(new[not before :]), new
        if not before:
            subwords, names = np.append(attention.END, subwords), [END_OF_TEXT.encode(), *new[1:]]
        self.lengths = np.append(self.lengths, np.diff(np.flatnonzero(self.begins[subwords]), append=len(subwords)))
        self.subwords = np.append(self.subwords, subwords)
        hashes = np.array([xxhash.xxh64_intdigest(n, SPARK_SEED) for n in names], np.uint64).astype(np.int64)
        self.hashes = np.append(self.hashes, hashes)
        places = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        common = self.words[places] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        self.places = np.append(self.places, np.where(common, places, -1))
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def layout(self, sequence: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Subwords of a word sequence as the model's inputs and targets, where its texts end, and where each word starts."""
        offsets = np.cumsum(self.lengths) - self.lengths
        sizes = self.lengths[sequence]
        stops = np.cumsum(sizes)
        starts = stops - sizes
        targets = self.subwords[np.repeat(offsets[sequence] - starts, sizes) + np.arange(stops[-1])]
        return np.concatenate([[attention.END], targets[:-1]]), targets, stops[ends - 1], starts

    def score(self, texts: list[list[bytes]]) -> pd.DataFrame:
        """One row per text, given as lower-case words: token counts and log10 scores.

        ``rare`` holds the hashes of words that are not common; an occurrence of
        such a word in training adds its ``gain`` to the word's probability here,
        as a multiple of it.
        """
        self.make_room()
        sequence, ends = self.sequence(texts)
        inputs, targets, stops, starts = self.layout(sequence, ends)
        first = np.concatenate([[0], ends[:-1]])
        subword, boundary = self.model.log_probabilities(inputs, targets, stops, self.begins)
        # A word is its subwords and a boundary after them, given the boundary before it.
        boundary = boundary[starts]
        spelled = np.add.reduceat(subword, starts) - boundary
        after = np.append(boundary[1:], 0)
        after[ends - 1] = 0
        spelled += after

        places = self.places[sequence]
        common = places >= 0
        shares = np.zeros((len(sequence), len(self.totals)))
        shares[common] = self.by_language[places[common]]
        # How well each language explains the words of the text so far.
        evidence = np.zeros_like(shares)
        evidence[common] = np.log(self.by_language + 1e-7)[places[common]]
        before = np.cumsum(evidence, 0) - evidence
        before -= np.repeat(before[first], np.diff(np.append(first, len(sequence))), 0)
        before += np.log(np.maximum(self.totals, 1e-9) / max(self.totals.sum(), 1))
        belief = np.exp(before - before.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        counted = (belief * shares).sum(1)

        total = np.logaddexp(spelled, np.log(np.maximum(counted, 1e-300))) - np.log(2)
        others = np.flatnonzero(~common)
        gains = (belief[others] @ self.left) * np.exp(np.minimum(-spelled[others], 600))
        cuts = np.searchsorted(others, ends[:-1])
        in_all = np.zeros(len(sequence))
        in_all[common] = np.log10(self.counts.sum(1) + 1)[places[common]]
        return pd.DataFrame({
            "n_tokens": np.diff(ends, prepend=0),
            "n_common": np.add.reduceat(common.astype(np.int64), first),
            "common_score": np.add.reduceat(in_all, first),
            "score": np.add.reduceat(total, first) / np.log(10),
            "rare": np.split(self.hashes[sequence[others]], cuts),
            "gains": np.split(gains, cuts),
        })


def _languages(docs: DataFrame) -> Column:
    """Place of a row's language among the most frequent; all others share the last."""
    if "lang" not in docs.columns:
        return F.lit(0)
    top = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES - 1).collect()
    place = F.lit(len(top))
    for k, row in enumerate(top):
        place = F.when(F.col("lang").eqNullSafe(F.lit(row["lang"])), k).otherwise(place)
    return place


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _draw(name: str) -> Column:
    """A number from 0 to 1 for each document."""
    return F.pmod(F.xxhash64("doc_id", F.lit(name)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[list[bytes]]]]:
    """Rows whose texts have about ``CHUNK`` characters together, and the words of each.

    Only these texts become Python objects, whatever the size of a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            rows = batch.slice(start, stop - start)
            yield rows, (_words(text.as_py()) for text in rows.column("text"))


def fit_scorer(docs: DataFrame, counts: DataFrame, ranks: dict[bytes, int], tokens: int) -> Scorer:
    """Train the attention model on ``docs`` and fetch the counts of common words."""
    n_docs = counts.where(F.col("word") == F.xxhash64(F.lit(END_OF_TEXT))).select("n").first()
    share = START_PASSAGES / max(n_docs["n"] if n_docs else 1, 1)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(1))).cast("int") + 1
    passages = docs.where(_draw("passage") < share).select("doc_id", text_words(F.col("text")).alias("words"))
    passages = passages.select("doc_id", F.array_join(F.slice("words", start, PASSAGE_WORDS), " ").alias("text"))
    texts = [row["text"] for row in sorted(passages.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))]

    common = counts.where(F.col("n") * COMMON_WORDS >= tokens).orderBy("word").toArrow()
    by_language = np.array([common[c].to_numpy() for c in counts.columns if c.startswith("n_")], np.int64).T
    totals = np.array(counts.agg(*[F.sum(c) for c in counts.columns if c.startswith("n_")]).first(), float)
    scorer = Scorer(ranks, None, common["word"].to_numpy(), by_language, np.nan_to_num(totals))
    scorer.prepare()
    inputs, targets, stops, _ = scorer.layout(*scorer.sequence(map(_words, texts or [""])))
    # A few passages are learned after fewer steps.
    scorer.model = attention.train(inputs, targets, stops, len(scorer.begins), steps=min(max(len(inputs) // 200, 200), 3000))
    learn_from_all(docs, scorer, tokens)
    return scorer


def learn_from_all(docs: DataFrame, scorer: Scorer, tokens: int) -> None:
    """Estimate the attention model from all documents, each partition on its own, and add up."""
    context = docs.sparkSession.sparkContext
    # Word counts play no part here.
    shared = context.broadcast(Scorer(scorer.ranks, scorer.model, np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(1)))
    size = len(scorer.begins)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, credits = shared.value, attention.Credits.none(size)
        own.prepare()
        for _, texts in _chunks(batches):
            # Spelled afresh, since the credits need the memory that remembered words would take.
            spelled = [np.append(own.spell(words), np.int32(attention.END)) for words in texts]
            targets, stops = np.concatenate(spelled), np.cumsum([len(ids) for ids in spelled])
            own.model.credit(np.append(np.int32(attention.END), targets[:-1]), targets, attention.windows(stops), credits)
        for seen, found in credits.rows():
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array([row.tobytes() for row in found], pa.binary())], ["token", "credits"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(rows["credits"]), np.float32).reshape(len(rows), -1)
        seen, sums = attention.summed(rows["token"].to_numpy(), found)
        return pd.DataFrame({"token": seen, "credits": [row.tobytes() for row in sums]})

    schema = "token int, credits binary"
    tasks = max(2 * context.defaultParallelism, tokens // LEARNED_WORDS)
    parts = docs.select("text").coalesce(tasks).mapInArrow(learn, schema)
    summed = parts.groupBy(F.pmod("token", F.lit(TOKEN_GROUPS))).applyInPandas(add, schema).toArrow()
    if summed.num_rows:
        found = np.frombuffer(b"".join(summed["credits"].to_pylist()), np.float32).reshape(summed.num_rows, -1)
        scorer.model.learn(attention.Credits.of_rows(size, summed["token"].to_numpy(), found))
    shared.unpersist()


def score_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Log10 probability of every text, beside that of a word-frequency base.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. Null and empty texts are a single end. Held-out documents are
    scored and never learned from. Without training documents the counts are
    zero and the attention model stays as it began. Repeated rows are scored
    each.
    """
    learned = docs.where(~is_held_out(F.col("doc_id")))
    place = _languages(learned)
    words = learned.select(place.alias("place"), F.explode(F.concat(word_hashes(F.col("text")), F.array(F.xxhash64(F.lit(END_OF_TEXT))))).alias("word"))
    groups = LANGUAGES if "lang" in docs.columns else 1
    counts = cut_lineage(words.groupBy("word").agg(F.count("*").alias("n"), *[F.count_if(F.col("place") == k).alias(f"n_{k}") for k in range(groups)]))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(fit_scorer(learned, counts, ranks, tokens))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _chunks(batches):
            found = pa.RecordBatch.from_pandas(shared.value.score(list(texts)), SCORES, preserve_index=False)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *found.columns], ["doc_id", *SCORES.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_common long, common_score double, score double, rare array<long>, gains array<double>"
    )
    scored = cut_lineage(scored).withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "gains"))).withColumnRenamed("rare", "word").join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"), F.sum(F.log10(F.col("n") * F.col("gains") + 1)).alias("gained")
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("gained", F.lit(0.0))).alias("score"),
    )
