"""Secrets in texts: known shapes, and strings that pass as random.

Known shapes are password-like assignments, access key ids and long
hexadecimal strings. Beyond them, every long token that mixes letters and
digits is put to a battery of randomness tests under the encoding its
characters suggest: chi-squared uniformity over the alphabet, the number of
runs above and below the alphabet's middle, and serial correlation. A token
counts as ordinary only where the battery rejects randomness; within each
length class the share of secrets lost that way is held by the
Benjamini-Hochberg procedure over the tokens of all documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage

#: In the order in which kinds are listed where spans start together.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
HINTS = (b"passw", b"secret", b"token", b"api")
#: Alphabets from narrow to wide; a token is tested under the first that holds it.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "url base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_ORDERS = [{c: k for k, c in enumerate(letters)} for letters in ENCODINGS.values()]
#: P-values are counted in steps of their logarithm, so many to a factor of e, to
#: find the cut of each length class. Values below ``LEAST`` share the first step.
STEPS, LEAST = 50, 1e-300


def _tail(z: float) -> float:
    """Two-sided p-value of a standard normal value."""
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float:
    """P-value of the battery: the smallest of its three, times three. Low values speak against randomness."""
    token = token.rstrip("=")
    order = next((o for o in _ORDERS if all(map(o.__contains__, token))), None)
    n = len(token)
    if order is None or n < 4:
        return 0.0
    values, size = [order[c] for c in token], len(order)
    counts = [values.count(v) for v in set(values)]
    chi = sum(c * c for c in counts) * size / n - n
    # Wilson-Hilferty: the cube root of chi-squared is close to normal.
    spread = 2 / (9 * (size - 1))
    uniform = 0.5 * math.erfc(((chi / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = [v >= size / 2 for v in values]
    ones = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    product = 2 * ones * (n - ones)
    if not product:
        return 0.0
    variance = product * (product - n) / (n * n * (n - 1))
    by_runs = _tail((runs - product / n - 1) / math.sqrt(variance)) if variance > 0 else 1.0
    mean = sum(values) / n
    power = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False)) / power if power else 1.0
    return min(1.0, 3 * min(uniform, by_runs, _tail((serial + 1 / n) * math.sqrt(n))))


def find_spans(text: str | None) -> list[tuple[int, int, int, float]]:
    """Kind (place in ``KINDS``), start, end and p-value of every span; known shapes have p-value 1."""
    text = text or ""
    found = []
    raw = text.encode("utf-8", "replace").lower()
    if any(hint in raw for hint in HINTS):
        found += [(0, *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(1, *m.span(), 1.0) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(2, *m.span(), 1.0) for m in HEX.finditer(text)]
    taken = sorted((start, end) for _, start, end, _ in found)
    for m in TOKEN.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((3, *m.span(), randomness(m[0])))
    return sorted(found, key=lambda s: (s[1], s[0]))


def _length_class(span: Column) -> Column:
    """Tokens of a similar length are judged together: doubling steps."""
    return F.floor(F.log2((span["end"] - span["start"]).cast("double"))).cast("int")


def _step(p: Column) -> Column:
    return F.ceil(F.log(F.greatest(p, F.lit(LEAST))) * STEPS).cast("int")


def scan_secrets(docs: DataFrame, lost_secrets: float = 0.05) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; code points, end exclusive) of every document.

    A null or empty text has no spans; every row is scanned whole and keeps its
    own result, repeated ids included. Random tokens that overlap a known shape
    are not reported twice.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end", "p"), s, strict=True)) for s in find_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "spans": pd.Series(rows, dtype=object)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = cut_lineage(docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, spans array<struct<kind: int, start: int, end: int, p: double>>"))
    tested = scanned.select(F.explode(F.filter("spans", lambda s: s["kind"] == 3)).alias("s"))
    steps = tested.groupBy(_length_class(F.col("s")).alias("length"), _step(F.col("s.p")).alias("step")).count().collect()
    cuts = rejection_cuts([(r["length"], r["step"], r["count"]) for r in steps], lost_secrets)
    cut = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair]) if cuts else F.create_map(F.lit(0), F.lit(0))
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter("spans", lambda s: (s["kind"] < 3) | (_step(s["p"]) > F.try_element_at(cut, _length_class(s))))
    return scanned.select("doc_id", F.transform(kept, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def rejection_cuts(counts: list[tuple[int, int, int]], rate: float) -> dict[int, int]:
    """Benjamini-Hochberg for each length class: the last step of p-values at which randomness is rejected.

    ``counts`` has the length class, the step of the p-value's logarithm
    and how many tokens fall there.
    """
    cuts = {}
    for length in {c[0] for c in counts}:
        steps = sorted((step, n) for at, step, n in counts if at == length)
        total, below, cut = sum(n for _, n in steps), 0, steps[0][0] - 1
        for step, n in steps:
            below += n
            if math.exp(step / STEPS) <= rate * below / total:
                cut = step
        cuts[length] = cut
    return cuts


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the known shapes, a digest of their spans, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return scan_secrets(docs).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
