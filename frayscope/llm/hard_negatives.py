"""Hard negatives of labelled embeddings from cover trees.

An extra coordinate gives all candidates the same norm, so a large inner
product is a small distance. Candidates are dealt to trees; a node covers its
points within a radius around its centre, which bounds their inner products
with an anchor from both sides. Blocks of anchors descend each tree, the most
promising node first, skip nodes outside an anchor's window of scores, and
compare the points of the leaves that are left exactly.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage
from frayscope.llm.vectors import matrix

#: Rows of a tree at most, about, and the number of trees that smaller inputs are still dealt to.
TREE_ROWS, SPREAD = 65_536, 32
LEAF_ROWS, CHILDREN = 256, 16
#: Anchors sent to a tree at once, and anchors that descend together.
BLOCK_ROWS, TOGETHER = 16_384, 1_024
#: Scores up to this size are compared exactly.
LARGEST = 2.0**46


@dataclass
class CoverTree:
    """Points in the order of their nodes. Node k covers points ``start[k]`` to
    ``end[k]`` within ``radius[k]`` of ``centre[k]``; its children are nodes
    ``child[k]`` to ``child[k + 1]``, none for a leaf."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray


def _spread_centres(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres that lie farthest from those before, each point's nearest one, and its distance."""
    chosen, nearest = [0], np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < CHILDREN and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        other = np.linalg.norm(points - points[chosen[-1]], axis=1)
        closer = other < distance
        nearest[closer], distance[closer] = len(chosen) - 1, other[closer]
    return np.array(chosen), nearest, distance


def build_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> CoverTree:
    """Cover tree of a part of the candidates."""
    norms = (points.astype(float) ** 2).sum(axis=1)
    if norms.max() > LARGEST:
        raise ValueError("embedding entries are too large for exact scores")
    lifted = np.column_stack([points, np.sqrt(norms.max() - norms)])
    order = np.arange(len(points))
    middle = lifted.mean(axis=0)
    centre, radius, start, end = [middle], [np.linalg.norm(lifted - middle, axis=1).max()], [0], [len(points)]
    child = []
    k = 0
    while k < len(centre):  # level by level, so children stand together
        child.append(len(centre))
        inside = order[start[k] : end[k]].copy()
        if len(inside) > LEAF_ROWS and radius[k] > 0:
            chosen, nearest, distance = _spread_centres(lifted[inside])
            if len(chosen) > 1:
                order[start[k] : end[k]] = inside[np.argsort(nearest, kind="stable")]
                at = start[k]
                for c, row in enumerate(chosen):
                    mine = nearest == c
                    centre.append(lifted[inside[row]])
                    radius.append(distance[mine].max())
                    start.append(at)
                    at += int(mine.sum())
                    end.append(at)
        k += 1
    child.append(len(centre))
    small = points[order].astype(np.result_type(np.min_scalar_type(points.min()), np.min_scalar_type(points.max())))
    return CoverTree(ids[order], labels[order], small, *map(np.array, (centre, radius, start, end, child)))


def best_in_windows(tree: CoverTree, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
    """For each anchor and window the ``k`` best points with ``low <= score <= high``,
    of the anchor's label or of others, never the anchor itself.

    Yields ``(anchors' rows, windows, points' rows, scores)``; ties go to smaller ids.
    """
    n = len(tree.ids)
    place = np.empty(n, np.int64)
    place[np.argsort(-tree.ids, kind="stable")] = np.arange(n)  # the smallest id has the highest place
    at_place = np.argsort(place)
    points, queries = tree.points.astype(float), anchors.astype(float)
    length = np.linalg.norm(queries, axis=1)
    # A point's key orders it by score, then by id; -1 - (a lowest key) marks an empty place.
    none = np.iinfo(np.int64).min
    best = np.full((len(anchors), low.shape[1], k), none)

    def reach(rows: np.ndarray, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        inner = queries[rows] @ tree.centre[nodes, :-1].T
        slack = np.outer(length[rows], tree.radius[nodes]) * (1 + 1e-9) + 1
        return inner - slack, inner + slack

    queue = [(0.0, 0, np.arange(len(anchors)), np.full(len(anchors), np.inf))]
    while queue:
        _, node, rows, most = heapq.heappop(queue)
        worst = best[rows].min(axis=2)
        needed = np.where(worst == none, low[rows], np.maximum(low[rows], worst // n)).min(axis=1)
        rows = rows[most >= needed]
        if not len(rows):
            continue
        first, last = tree.child[node], tree.child[node + 1]
        if first < last:
            least, most = reach(rows, slice(first, last))
            top = high[rows].max(axis=1)
            for c in range(last - first):
                open_ = least[:, c] <= top
                if open_.any():
                    heapq.heappush(queue, (-float(most[open_, c].max()), int(first + c), rows[open_], most[open_, c]))
            continue
        part = slice(tree.start[node], tree.end[node])
        scores = (queries[rows] @ points[part].T).astype(np.int64)
        fits = ((labels[rows, None] == tree.labels[part]) == same) & (ids[rows, None] != tree.ids[part])
        keys = scores * n + place[part]
        for w in range(low.shape[1]):
            allowed = fits & (scores >= low[rows, w, None]) & (scores <= high[rows, w, None])
            found = np.concatenate([best[rows, w], np.where(allowed, keys, none)], axis=1)
            best[rows, w] = np.partition(found, -k, axis=1)[:, -k:]
    row, window, slot = np.nonzero(best != none)
    keys = best[row, window, slot]
    return row, window, at_place[keys % n], keys // n


def _pack(tree: CoverTree) -> bytes:
    out = io.BytesIO()
    np.savez(out, **asdict(tree))
    return out.getvalue()


def _unpack(data: bytes) -> CoverTree:
    return CoverTree(**np.load(io.BytesIO(data)))


def _every(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search(forest: DataFrame, anchors: DataFrame, width: int, trees: int, blocks: int, same: bool, k: int) -> DataFrame:
    """Best points of every tree for each anchor and window: ``anchor_id, window, id, score``."""

    def search(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        if left.num_rows and right.num_rows:
            tree = _unpack(left["data"][0].as_py())
            for k0 in range(0, right.num_rows, TOGETHER):
                part = right.slice(k0, TOGETHER)
                ids = part["vec_id"].to_numpy()
                windows = pd.DataFrame(part["windows"].to_pylist())
                low, high = (windows.map(lambda w, i=i: w[i] if w else (1, 0)[i]).to_numpy(float) for i in (0, 1))
                row, window, point, score = best_in_windows(tree, ids, part["label"].to_numpy(), matrix(part["x"], width), low, high, same, k)
                parts.append(pa.table({"anchor_id": ids[row], "window": window, "id": tree.ids[point], "score": score}))
        return pa.concat_tables(parts) if parts else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "window", "id", "score")})

    left = forest.withColumn("block", _every(blocks)).groupBy("tree", "block")
    right = anchors.withColumn("tree", _every(trees)).groupBy("tree", "block")
    return left.cogroup(right).applyInArrow(search, "anchor_id bigint, window bigint, id bigint, score bigint")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives for each anchor and positive: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    ``embeddings`` has whole-number vectors: ``vec_id, label, x``; ``is_anchor``
    picks the anchors. Scores are exact inner products, ties go to the smaller
    id. An anchor's positives are its best other rows of the same label. The
    negatives of a positive are the best rows of other labels that score
    ``low`` to ``high`` percent of it; so a positive below zero has none.

    Rows with a null id, label or vector take no part. Of rows with the same
    id the one with the least label and vector counts. Shorter vectors are
    filled up with zeros. Without anchors, positives or negatives there are no
    rows.
    """
    complete = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull())
    least = complete.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
    rows = cut_lineage(least.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"), "row.x", is_anchor.alias("anchor")))
    total, chosen, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("x"))).first()
    trees = max(min(SPREAD, -(-total // LEAF_ROWS)), -(-total // TREE_ROWS), 1)
    blocks = max(-(-chosen // BLOCK_ROWS), 1)
    width = width or 0

    def plant(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree = build_tree(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["x"], width))
        return pa.table({"tree": pa.array([key[0].as_py()], pa.int32()), "data": [_pack(tree)]})

    dealt = rows.select("vec_id", "label", "x", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int").alias("tree"))
    forest = cut_lineage(dealt.groupBy("tree").applyInArrow(plant, "tree int, data binary"))
    anchors = rows.where("anchor").select("vec_id", "label", "x", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"))

    def window(lowest: Column, highest: Column) -> Column:
        return F.array(lowest.cast("double"), highest.cast("double"))

    anywhere = anchors.withColumn("windows", F.array(window(F.lit(float("-inf")), F.lit(float("inf")))))
    order = [F.desc("score"), F.asc("id")]
    near = _search(forest, anywhere, width, trees, blocks, True, positives)
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))).where(F.col("rank") <= positives)
    chosen_positives = cut_lineage(near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    scores = chosen_positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("window", "positive_score"))).alias("scores"))
    # Bounds in whole scores: low * p <= 100 * s <= high * p.
    bounds = F.transform("scores", lambda s: window(F.ceil(s["positive_score"] * low / 100), F.floor(s["positive_score"] * high / 100)))
    around = anchors.join(scores.select(F.col("anchor_id").alias("vec_id"), bounds.alias("windows")), "vec_id")
    hard = _search(forest, around, width, trees, blocks, False, negatives)
    hard = hard.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(*order))).where(F.col("rank") <= negatives)
    return hard.join(chosen_positives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
