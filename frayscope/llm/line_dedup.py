"""Removal of lines that other documents already hold, through a sharded minimal perfect hash.

The distinct line hashes are dealt to shards of bounded size. Each shard is a
minimal perfect hash: a few bits a line that map its hashes to the places 0 to
n-1 without gaps, and arrays at these places with a short fingerprint, the
number of documents with the line, and the first of them. Documents send the
hashes of their lines to the arrays; lines are never joined with lines. A
shard that very common lines make busy is copied to several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import SPACES, ascii_lower, cut_lineage, free_name, sha256_hex

#: Shorter lines (code points without outer white space) are never removed.
MIN_CHARS = 10
LINES_A_SHARD = 250_000
PROBES_A_TASK = 1_000_000
ARRAYS = "bits binary, sizes array<int>, fingerprints binary, counts binary, owners binary"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit values of the keys, another set for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct keys: each level places the keys that land alone."""
    levels = []
    while len(keys):
        at = _mixed(keys, len(levels)) % np.uint64(2 * len(keys))
        alone = np.bincount(at.astype(np.int64), minlength=2 * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def look_up(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Place of each key; -1 where a key is surely not among those the hash was built from."""
    places, open_keys, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for k, level in enumerate(levels):
        at = _mixed(keys[open_keys], k) % np.uint64(len(level))
        hit, ranks = level[at], np.cumsum(level)
        places[open_keys[hit]] = before + ranks[at[hit]] - 1
        before += int(ranks[-1])
        open_keys = open_keys[~hit]
    return places


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1000) >> np.uint64(48)).astype(np.uint16)


def pack_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One row of ``ARRAYS`` for a shard's lines (``line``, ``n_docs``, ``owner``)."""
    keys = lines["line"].to_numpy()
    levels = build_hash(keys)
    order = np.argsort(look_up(levels, keys))
    return pd.DataFrame([{
        "shard": lines["shard"].iloc[0],
        "slices": -(-int(lines["n_docs"].sum()) // PROBES_A_TASK),
        "bits": np.packbits(np.concatenate(levels)).tobytes(),
        "sizes": [len(level) for level in levels],
        "fingerprints": _fingerprint(keys[order]).tobytes(),
        "counts": np.minimum(lines["n_docs"].to_numpy()[order], 2**32 - 1).astype(np.uint32).tobytes(),
        "owners": lines["owner"].to_numpy(np.int64)[order].tobytes(),
    }])


def probe_shard(probes: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The probes whose line belongs to another document."""
    if probes.empty or shard.empty:
        return probes[["doc_id", "version", "line_no"]].iloc[:0]
    arrays = shard.iloc[0]
    ends = np.cumsum(arrays["sizes"])
    levels = np.split(np.unpackbits(np.frombuffer(arrays["bits"], np.uint8), count=ends[-1]).astype(bool), ends[:-1])
    keys = probes["line"].to_numpy()
    places = look_up(levels, keys)
    known = (places >= 0) & (np.frombuffer(arrays["fingerprints"], np.uint16)[places] == _fingerprint(keys))
    shared = np.frombuffer(arrays["counts"], np.uint32)[places] > 1
    foreign = (probes["doc_id"] != np.frombuffer(arrays["owners"], np.int64)[places]).to_numpy()
    return probes.loc[known & shared & foreign, ["doc_id", "version", "line_no"]]


def line_key(line: Column) -> Column:
    """A line without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each shared line kept only in the smallest ``doc_id`` that holds it.

    Lines are compared by ``line_key``; lines of fewer than ``MIN_CHARS`` code
    points stay. Adds ``n_lines`` (before) and ``n_dropped``, replacing columns
    of these names. A null text is one empty line. Rows that share an id are
    one document; rows with a null id neither own nor lose lines. ``doc_id`` is
    an integer.
    """
    carried = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    version = F.xxhash64("text")
    exploded = docs.where("doc_id is not null").select("doc_id", version.alias("version"), F.posexplode(_lines(F.col("text"))).alias("line_no", "text"))
    lines = exploded.withColumn("key", line_key(F.col("text"))).where(F.length("key") >= MIN_CHARS).select(
        "doc_id", "version", "line_no", F.xxhash64("key").alias("line")
    )
    distinct = cut_lineage(
        lines.groupBy("line").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .select("line", "owner", F.when(F.col("owner") == F.col("last"), 1).otherwise(F.greatest("n", F.lit(2))).alias("n_docs"), "n")
    )
    shards = max(1, -(-distinct.count() // LINES_A_SHARD))
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")
    index = cut_lineage(distinct.select("line", "owner", "n_docs", shard).groupBy("shard").applyInPandas(pack_shard, f"shard int, slices int, {ARRAYS}"))

    # One small row for each LINES_A_SHARD distinct lines.
    busy = F.broadcast(index.select("shard", F.col("slices").alias("tasks")))
    probes = lines.select("*", shard).join(busy, "shard").select("*", F.pmod(F.xxhash64("doc_id"), "tasks").cast("int").alias("slice")).drop("tasks")
    copies = index.select("*", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")).drop("slices")
    foreign = probes.groupBy("shard", "slice").cogroup(copies.groupBy("shard", "slice")).applyInPandas(probe_shard, "doc_id long, version long, line_no int")
    dropped = foreign.groupBy("doc_id", "version").agg(F.collect_set("line_no").alias("places"))

    own, gone = free_name(docs, "version"), free_name(docs, "gone")
    marked = docs.select(*carried, version.alias(own)).join(dropped.select("doc_id", F.col("version").alias(own), F.col("places").alias(gone)), ["doc_id", own], "left")
    all_lines = _lines(F.col("text"))
    places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone)
    kept = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(F.transform(places, lambda k: F.get(all_lines, k)), "\n"))
    return marked.select(
        *(kept.alias("text") if c == "text" else F.col(c) for c in carried),
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_digests(docs: DataFrame) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of the text that stays."""
    return drop_shared_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", sha256_hex(F.coalesce("text", F.lit(""))).alias("kept_sha256")
    )
