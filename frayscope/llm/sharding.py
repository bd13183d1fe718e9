"""Shards of near-equal bytes from sampled splitters.

Records are ordered by the hash of their text, so equal texts are neighbours.
Keys sampled in proportion to record size give quantile boundaries; they cut
the order into many small ranges, which are dealt to the shards in order by
their exact bytes. A range that holds far more than its share is subdivided by
text first. Only the copies of a text too large for even shards are parted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frayscope.llm.common import cut_lineage

#: Ranges are found by two short scans over GROUPS boundaries each.
GROUPS = 64
RANGES = GROUPS * GROUPS
SAMPLES_A_RANGE = 16
#: A range over so many times its share of bytes is subdivided.
OVERFULL = 3
#: Copies of a text stay together up to this share of a shard's bytes.
MAX_TEXT_SHARE = 0.02
#: Rows that one task numbers at most, about.
CELL_ROWS = 200_000


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted boundaries are at or below the key."""
    blocks = [bounds[k : k + GROUPS] for k in range(0, len(bounds), GROUPS)]
    at = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda b: b <= key))
    inner = F.element_at(F.array(*[F.lit(b) for b in blocks]), F.greatest(at, F.lit(1)))
    return F.when(at == 0, 0).otherwise((at - 1) * GROUPS + F.size(F.filter(inner, lambda b: b <= key)))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), so
    empty documents are spread too. Slots count from 0 in each shard without
    gaps. Equal texts share a shard unless they hold over ``MAX_TEXT_SHARE`` of
    one, or over ``CELL_ROWS`` rows. Repeated ids and null ids are rows like any other; no rows give no
    rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ))
    total = sized.agg(F.sum("size")).first()[0] or 0
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sized.where(draw < F.col("size") * F.lit(SAMPLES_A_RANGE * RANGES / max(total, 1)))
    bounds = sample.agg(F.percentile_approx("key", [k / RANGES for k in range(1, RANGES)], 100_000)).first()[0]
    placed = sized.withColumn("range", _range_of(F.col("key"), sorted(set(bounds))) if bounds else F.lit(0))

    share = max(total / RANGES, 1)
    filled = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = filled.select("range", F.greatest(
        F.when(F.col("bytes") > OVERFULL * share, F.ceil(F.col("bytes") / share)).otherwise(1),
        F.ceil(F.col("rows") / CELL_ROWS),
    ).alias("parts"))
    texts = sized.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where("rows > 1")
    # At most shards / MAX_TEXT_SHARE texts, and one for each CELL_ROWS rows.
    large = texts.where((F.col("bytes") > MAX_TEXT_SHARE * total / shards) | (F.col("rows") > CELL_ROWS)).select(
        "key", F.ceil(F.greatest(F.col("bytes") / share, F.col("rows") / CELL_ROWS)).alias("pieces")
    )
    mixed = F.xxhash64("key")
    part = F.when(F.col("pieces").isNull(), F.pmod(mixed, "parts")).otherwise(F.pmod(mixed, F.lit(1 << 40)) + (1 << 40))
    piece = F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), "pieces"))
    cells = placed.join(F.broadcast(parts), "range").join(F.broadcast(large), "key", "left")
    cells = cut_lineage(cells.select("doc_id", "size", "text_crc32", "range", part.alias("part"), piece.alias("piece")))

    cell = ["range", "part", "piece"]
    in_order = Window.orderBy(*cell)
    dealt = cells.groupBy(*cell).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    dealt = dealt.withColumn("middle", F.sum("bytes").over(in_order) - F.col("bytes") / 2)
    dealt = dealt.withColumn("shard", F.least(F.floor(F.col("middle") * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    dealt = dealt.withColumn("offset", F.sum("rows").over(Window.partitionBy("shard").orderBy(*cell)) - F.col("rows"))
    row = F.row_number().over(Window.partitionBy(*cell).orderBy("text_crc32", "doc_id"))
    return (
        cells.withColumn("row", row).join(dealt.select(*cell, "shard", "offset"), cell)
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row") - 1).alias("slot"))
    )
