"""Cut a corpus into shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.work import running_total, saved, slice_bits


def shuffle_key(seed: int, *cols: str) -> F.Column:
    """An evenly spread long in 0 .. 2^62 that shuffles rows the same way each run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 2)


def stratified_shards(docs: DataFrame, shards: int = 16, seed: int = 17, id_col: str = "doc_id",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` shards.

    Rows are shuffled within their source by a seeded hash.  The r-th of n rows
    of a source gets the fractional rank (r + 1/2) / n; all rows are ordered by
    it and cut into equal runs, so each shard holds each source in its overall
    share, and row counts differ by one at most.

    Returns (id, source, size, text_crc32, shard, slot), ``size`` being the
    text's UTF-8 bytes plus one.  A null text counts as empty, a null source is
    a source of its own, and repeated rows are placed one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"))
                 .withColumn("shuffled", shuffle_key(seed, "id", "text_crc32")), "shard-rows")
    total = rows.count()
    bits = slice_bits(total)
    ties = [F.col("id"), F.col("text_crc32"), F.col("size")]
    ranked = running_total(rows, ["source"], "shuffled", ties, {"rank": F.lit(1).cast("long")}, bits)
    ranked = saved(ranked.withColumn(
        "fraction", ((F.col("rank") + 0.5) / F.col("rank_all") * F.lit(2.0 ** 62)).cast("long")), "shard-ranks")
    placed = running_total(ranked, [], "fraction", [F.col("source"), F.col("shuffled"), *ties],
                           {"place": F.lit(1).cast("long")}, bits)
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    return (placed.withColumn("shard", shard)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "text_crc32",
                    F.col("shard").cast("int").alias("shard"),
                    (F.col("place") - F.expr(f"(shard * {total} + {shards - 1}) div {shards}")).alias("slot")))
