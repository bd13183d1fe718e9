"""Quality rules whose verdict comes from an isolation forest.

Every document is described by rule statistics (length, symbols, repeated
lines and phrases, capitals, ...). A document fails outright when it is very
short or mostly repetition. For the rest, an isolation forest over the
statistics measures how few random splits set the document apart; a document
that is set apart faster than the calibrated threshold is rejected.

The forest and its threshold are fitted on a bounded sample of labelled rows
(``sample_rows``); statistics and verdicts cover every document in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import SPACES

#: Characters that markup and tables leave behind in extracted text.
SYMBOLS = "#*$%&|<>"
WINDOW = 8
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper"]
VERDICT = {**{c: "long" for c in STATISTICS}, "base_failed": "boolean", "anomaly": "double", "kept": "boolean"}
#: Odd 64-bit multipliers, one for each word of a window.
_MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside windows of eight that occur at least twice, and distinct words."""
    ids: dict[bytes, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0, len(ids)
    windows = np.zeros(n, np.uint64)
    for k, factor in enumerate(_MULTIPLIERS):
        windows += numbers[k : k + n] * factor
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0, len(ids)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum()), len(ids)


def rule_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; a missing text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = text.split("\n")
    seen: set[str] = set()
    duplicates = 0
    for line in lines:
        if line in seen:
            duplicates += 1
        elif line.strip(SPACES):
            seen.add(line)
    repeats, distinct = repeated_words(words)
    codes = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeats,
        len(lines),
        distinct,
        int(((codes >= 65) & (codes <= 90)).sum()),
    )


def features(stats: pd.DataFrame) -> np.ndarray:
    """What the forest splits on; repetition is left to the base rules.

    Mean word length, and the shares of symbols and of capitals, as square
    roots so that small shares stand out from none.
    """
    words, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    return np.column_stack([stats["word_chars"] / words, np.sqrt(stats["n_symbols"] / chars), np.sqrt(stats["n_upper"] / chars)]).astype(np.float64)


def _usual_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a random tree of n rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random split trees in arrays: one row a tree, one column a node (children of k: 2k+1, 2k+2)."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    usual: float

    @staticmethod
    def fit(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200, sample: int = 256, depth: int = 10, seed: int = 10) -> IsolationForest:
        """Grow trees on samples of the ordinary ``rows``, each split drawn within the box from ``low`` to ``high``.

        Splitting the box, and not only the range of the rows in a node, also
        isolates values that no ordinary row has.
        """
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        nodes = 2 ** (depth + 1) - 1
        feature, cut, length = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), sample, replace=False)], low, high)]
            while todo:
                node, level, part, floor, top = todo.pop()
                open_features = np.flatnonzero(top > floor)
                if level == depth or len(part) < 2 or not len(open_features):
                    length[t, node] = level + _usual_path(len(part))
                    continue
                f = rng.choice(open_features)
                at = rng.uniform(floor[f], top[f])
                feature[t, node], cut[t, node] = f, at
                left, axis = part[:, f] <= at, np.arange(len(low)) == f
                todo += [(2 * node + 1, level + 1, part[left], floor, np.where(axis, at, top)), (2 * node + 2, level + 1, part[~left], np.where(axis, at, floor), top)]
        return IsolationForest(feature, cut, length, max(_usual_path(sample), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, 0 to 1; short paths score high."""
        total = np.zeros(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            while True:
                f = feature[node]
                inner = np.flatnonzero(f >= 0)
                if not len(inner):
                    break
                at = node[inner]
                node[inner] = 2 * at + 1 + (rows[inner, f[inner]] > cut[at])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


@dataclass
class QualityModel:
    """A fitted forest and the highest anomaly that is still accepted."""

    forest: IsolationForest | None
    threshold: float

    def judge(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """Statistics and verdict (the columns of ``VERDICT``) of each text."""
        out = pd.DataFrame([rule_statistics(t) for t in texts], columns=STATISTICS, dtype="int64")
        out["base_failed"] = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
        out["anomaly"] = self.forest.scores(features(out)) if self.forest and len(out) else 0.0
        out["kept"] = ~out["base_failed"] & (out["anomaly"] <= self.threshold)
        return out


def calibrate(scores: np.ndarray, good: np.ndarray, lost_good: float) -> float:
    """The threshold that rejects most bad rows while at most ``lost_good`` of the good ones go.

    It lies midway between the highest accepted good score and the next score above it.
    """
    if not good.any():
        return float("inf")
    limit = np.sort(scores[good])[::-1][int(lost_good * good.sum())]
    above = scores[scores > limit]
    return float((limit + above.min()) / 2 if len(above) else np.inf)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, lost_good: float = 0.0002) -> QualityModel:
    """Fit the forest and its threshold on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without
    either are ignored, and of contradicting labels the lower counts. Without
    usable labels the model accepts whatever passes the base rules.
    """
    labelled = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("_quality", "text")

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = QualityModel(None, np.inf).judge(batch["text"])
            yield out[[*STATISTICS, "base_failed"]].assign(quality=batch["_quality"].to_numpy())

    rows = texts.mapInPandas(statistics, ", ".join(f"{c} long" for c in STATISTICS) + ", base_failed boolean, quality int").toPandas()
    rows = rows[~rows["base_failed"]].sort_values(STATISTICS, ignore_index=True)
    if len(rows) < 2:
        return QualityModel(None, float("inf"))
    points, good = features(rows), (rows["quality"] > 0).to_numpy()
    forest = IsolationForest.fit(points[good] if good.any() else points, points.min(0), points.max(0))
    return QualityModel(forest, calibrate(forest.scores(points), good, lost_good))


def judge_documents(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) with the columns of ``VERDICT``.

    A null or empty text has zero counts and fails; rows are never merged. An
    input column named like a verdict column is replaced.
    """
    carried = [c for c in (docs.columns if keep is None else keep) if c not in VERDICT]
    source = docs.select(*{*carried, "text"})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[carried].reset_index(drop=True), model.judge(batch["text"])], axis=1)

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried), *(f"{c} {t}" for c, t in VERDICT.items())])
    return source.mapInPandas(judge, schema)
