"""Groups of documents whose word shingles overlap, through R-trees over count vectors.

The shingles of a document are hashed into groups; how many fall into each
group is the document's point. Two documents share at most the sum of the
smaller coordinates of their points, and a document and a box of points at
most the sum of the smaller of its coordinates and the box's upper edge. So an
R-tree over points finds the documents that can still be similar enough;
those are then compared shingle by shingle.

One tree over a whole corpus would have to compare nearly all its boxes, since
points of unrelated texts lie close together in every coordinate. The trees
are therefore built over neighbourhoods: documents whose shingles have the same
first element in both of two random orders, for ``BANDS`` such pairs of orders.
Documents of similarity s meet in one with probability 1 - (1-s*s)**BANDS: for
0.75, all but one pair in 10**10. Documents that only share a passage hardly
ever meet.

Copies of one text are one node. Each node is first compared with one other,
the smallest that leads a neighbourhood of it. After that, trees only look for
links between different components, and a link joins its two components at
once. So a large group of near copies costs a few comparisons a document, and a
neighbourhood never gives more links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage
from frayscope.llm.components import connected_components

WORDS = 5
BANDS = 28
GROUPS = 64
LEAF = 16
#: Nodes and shingles of one neighbourhood that a task compares at once; larger ones are compared block by block.
BLOCK = 2048
BLOCK_SHINGLES = 2_000_000
SHINGLES_A_TASK = 2_000_000
SMALL_ROWS = 1_000_000
_RANDOM = np.random.default_rng(5)
_WORD_FACTORS, _ORDERS = (_RANDOM.integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for n in (WORDS, 2 * BANDS))


class _WordHashes(dict):
    """64-bit hashes of words, remembered until there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; a shorter text is one shingle, an empty one has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    values = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(values):
        return values
    n = max(1, len(values) - WORDS + 1)
    total = np.full(n, min(len(values), WORDS), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS[: len(values)]):
        total += values[k : k + n] * factor
    total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(total ^ (total >> np.uint64(32)))


def least_shared(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of sizes a and b share at least when 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


class RTree:
    """Boxes over points, packed by halving along the widest side; each level halves the number of boxes."""

    def __init__(self, points: np.ndarray):
        order, todo = [], [np.arange(len(points))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                order.append(part)
                continue
            side = np.ptp(points[part], axis=0).argmax()
            part = part[np.argsort(points[part, side], kind="stable")]
            todo += [part[len(part) // 2 :], part[: len(part) // 2]]
        self.leaves = order
        sizes = points.sum(1)
        self.levels = [(np.array([points[p].max(0) for p in order]), np.array([sizes[p].min() for p in order]))]
        while len(self.levels[-1][0]) > 1:
            tops, least = self.levels[-1]
            at = np.arange(0, len(tops), 2)
            self.levels.append((np.maximum.reduceat(tops, at), np.minimum.reduceat(least, at)))

    def search(self, queries: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the leaves that can hold a point similar enough, as (query, rows)."""
        sizes = queries.sum(1)
        for first in range(0, len(queries), 64):
            at = np.arange(first, min(first + 64, len(queries)))
            boxes = np.zeros(len(at), np.int64)
            for depth, (tops, least) in enumerate(reversed(self.levels)):
                if depth:
                    at, boxes = np.repeat(at, 2), (2 * boxes[:, None] + [0, 1]).ravel()
                    inside = boxes < len(tops)
                    at, boxes = at[inside], boxes[inside]
                bound = np.minimum(queries[at], tops[boxes]).sum(1)
                open_boxes = bound >= least_shared(sizes[at], least[boxes], percent)
                at, boxes = at[open_boxes], boxes[open_boxes]
            for q, box in zip(at.tolist(), boxes.tolist(), strict=True):
                yield q, self.leaves[box]


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each group."""
    return np.bincount((shingles >> np.uint64(58)).astype(np.int64), minlength=GROUPS)


def similar_points(points: np.ndarray, labels: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with later rows of other labels whose points leave room for the similarity.

    The labels are read as the search goes on, so a caller may join components meanwhile.
    """
    sizes = points.sum(1)
    for q, rows in RTree(points).search(points, percent):
        rows = rows[(rows > q) & (labels[rows] != labels[q])]
        bound = np.minimum(points[q], points[rows]).sum(1)
        rows = rows[bound >= least_shared(sizes[q], sizes[rows], percent)]
        if len(rows):
            yield q, rows


def joining_links(sets: list[np.ndarray], labels: np.ndarray, percent: int, blocks: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Index pairs of similar sets that join all components (``labels``) which have a link.

    ``labels`` is changed to the joined components. With ``blocks``, only sets of different blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    numbered = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.split(numbered, np.cumsum(sizes)[:-1])
    mine = np.zeros(len(numbered), bool)
    links = []
    for q, rows in similar_points(np.array([count_vector(s) for s in sets]), labels, percent):
        if blocks is not None:
            rows = rows[blocks[rows] != blocks[q]]
        mine[parts[q]] = True
        shared = np.array([np.count_nonzero(mine[parts[r]]) for r in rows], np.int64)
        mine[parts[q]] = False
        for r in rows[100 * shared >= percent * (sizes[q] + sizes[rows] - shared)].tolist():
            if labels[r] != labels[q]:
                labels[labels == labels[r]] = labels[q]
                links.append((q, r))
    return links


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: set size, node (hash of the set; null if empty), neighbourhoods and point."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        seeds = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingle_hashes(text, known)
                if not len(s):
                    rows.append((0, None, None, None))
                    continue
                minima = np.array([(s * factor).min() for factor in _ORDERS])
                meeting = (minima[::2] * _WORD_FACTORS[0] + minima[1::2]) ^ seeds
                node = np.uint64(xxhash.xxh64_intdigest(s.tobytes())).astype(np.int64)
                rows.append((len(s), int(node), meeting.astype(np.int64), count_vector(s).astype(np.int32)))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "places", "point"])
            yield out.assign(node=out["node"].astype("Int64"), doc_id=batch["doc_id"].to_numpy())

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long, places array<long>, point array<int>"
    return docs.select("doc_id", "text").mapInPandas(sketch, schema)


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a stored table that was counted to be small; a larger one is shuffled."""
    return F.broadcast(df) if rows <= SMALL_ROWS else df


def _room(percent: int) -> Column:
    """Whether the points of a pair leave room for the similarity."""
    shared = F.aggregate(F.zip_with("point_a", "point_b", lambda a, b: F.least(a, b)), F.lit(0), lambda total, x: total + x)
    return (100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))


def _shingle_sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` (sorted hashes as bytes) of the distinct nodes of ``wanted``."""
    wanted = cut_lineage(wanted.select("node").distinct().join(nodes.select("node", "first_id"), "node"))

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_hashes(t, known).tobytes() for t in batch["text"]]})

    texts = docs.select("doc_id", "text").join(_small(wanted, wanted.count()), F.col("doc_id") == F.col("first_id"))
    return texts.select("node", "text").mapInPandas(shingles, "node long, shingles binary")


def _confirmed(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose shingle sets are similar enough, compared in full."""
    pairs = cut_lineage(pairs)
    # Both sides read the sets, so they are stored.
    sets = cut_lineage(_shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), docs, nodes))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.loc[keep, ["a", "b"]]

    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    return cut_lineage(both.select("a", "b", "set_a", "set_b").mapInPandas(compare, "a long, b long"))


def _labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node``, its ``n_shingles`` and ``label``: its component, or itself where it has no link."""
    found = connected_components(links)
    return nodes.join(found, "node", "left").select("node", "n_shingles", F.coalesce("component", "node").alias("label"))


def _parts(rows: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(rows / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def _cells(members: DataFrame, mixed: DataFrame, tasks: int) -> DataFrame:
    """The members of ``mixed`` neighbourhoods dealt to ``cell``, each for one task; ``low`` and ``high`` are the blocks it compares.

    Neighbourhoods of one block share ``tasks`` cells. In larger ones, members
    of the component ``least``, mostly the largest, have blocks below 0, which
    are compared with all blocks from 0 on but not with each other.
    """
    members = members.join(mixed, "key")
    others = members.where("label <> least").groupBy("key").agg(F.count("*").alias("other_rows"), F.sum("n_shingles").alias("other_shingles"))
    sizes = mixed.join(others, "key").select(
        "key",
        _parts(F.col("other_rows"), F.col("other_shingles")).alias("outer"),
        F.when(_parts(F.col("rows"), F.col("shingles")) == 1, 0)
        .otherwise(_parts(F.col("rows") - F.col("other_rows"), F.col("shingles") - F.col("other_shingles"))).alias("inner"),
    )
    draw = F.xxhash64("node")
    block = F.when((F.col("label") == F.col("least")) & (F.col("inner") > 0), -1 - F.pmod(draw, "inner")).otherwise(F.pmod(draw, "outer")).cast("int")
    first = F.when(F.col("block") < 0, 0).otherwise(-F.col("inner"))
    dealt = members.join(sizes, "key").withColumn("block", block).withColumn("partner", F.explode(F.sequence(first, F.col("outer") - 1)))
    pair = [F.least("block", "partner"), F.greatest("block", "partner")]
    cell = F.when(F.col("inner") + F.col("outer") == 1, F.pmod("key", F.lit(tasks))).otherwise(tasks + F.pmod(F.xxhash64("key", *pair), F.lit(1 << 40)))
    return dealt.select("key", "node", "label", "block", pair[0].alias("low"), pair[1].alias("high"), cell.alias("cell"))


def similar_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when 100 * intersection >= ``percent`` * union of
    their sets; ``component_id`` is the smallest id reachable over links. A text
    without words is linked with nothing. A row with a null id keeps it, and
    gets the component of its equals if one of them has an id. ``doc_id`` is an
    integer and, where set, unique to a text.
    """
    sketches = cut_lineage(_sketches(docs))
    full = sketches.where("node is not null and doc_id is not null")
    first = full.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = cut_lineage(
        full.join(first, ["node", "doc_id"]).dropDuplicates(["node"])
        .select("node", F.col("doc_id").alias("first_id"), "n_shingles", "places", "point")
    )
    members = nodes.select("node", F.explode("places").alias("key"))
    shared = members.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.count("*").alias("rows")).where("hub < last")
    shared = cut_lineage(shared)
    meeting = _small(shared.select("key", "hub"), shared.count())
    near = members.join(meeting, "key").where("node <> hub").groupBy(F.col("node").alias("b")).agg(F.min("hub").alias("a"))
    side = [nodes.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("point").alias(f"point_{s}")) for s in "ab"]
    links = _confirmed(near.join(side[0], "a").join(side[1], "b").where(_room(percent)).select("a", "b"), docs, nodes, percent)

    labels = cut_lineage(_labelled(nodes, links))
    rest = members.join(meeting.select("key"), "key").join(labels, "node")
    sized = rest.groupBy("key").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles")
    )
    mixed = cut_lineage(sized.where("least < most").drop("most"))
    tasks = max(1, -(-(mixed.agg(F.sum("shingles")).first()[0] or 0) // SHINGLES_A_TASK))
    cells = cut_lineage(_cells(rest, mixed, tasks))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        names, blocks = cell["node"].to_numpy(), cell["block"].to_numpy()
        labels = np.unique(cell["label"], return_inverse=True)[1]
        out = []
        for (_, low, high), rows in cell.groupby(["key", "low", "high"], sort=False).indices.items():
            own = labels[rows]
            before = own.copy()
            out += [(names[rows[a]], names[rows[b]]) for a, b in joining_links([sets[k] for k in rows], own, percent, blocks[rows] if low < high else None)]
            # Components joined here are one for the task's other neighbourhoods too.
            joined = np.arange(len(cell))
            joined[before] = own
            labels = joined[labels]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    more = cells.join(_shingle_sets(cells, docs, nodes), "node").groupBy("cell").applyInPandas(search, "a long, b long")
    final = _labelled(nodes, links.unionByName(more)).join(nodes.select("node", "first_id"), "node")
    smallest = final.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = final.join(smallest, "label").select("node", "component_id")
    return sketches.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The document with the smallest id of each group of similar ones; rows with a null id all stay."""
    extra = similar_groups(docs, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
