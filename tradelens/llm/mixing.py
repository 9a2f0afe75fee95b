"""Interleave document sources so that every stretch of the stream holds them
in their target weights."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.sharding import shuffle_key
from tradelens.llm.work import running_total, slice_bits

BLOCK_BYTES = 32_768
CYCLE = 10_000


def tempered_weights(sizes: dict[str | None, int], power: float = 0.7) -> dict[str | None, float]:
    """Weights that favour small sources: shares of the total, to ``power``."""
    raw = {s: max(n, 1) ** power for s, n in sizes.items()}
    total = sum(raw.values())
    return {s: x / total for s, x in raw.items()}


def whole_units(weights: dict[str | None, float], cycle: int) -> dict[str | None, int]:
    """Weights as whole numbers that add up to ``cycle``, one at least each."""
    total = sum(weights.values())
    exact = {s: 1 + w / total * (cycle - len(weights)) for s, w in weights.items()}
    units = {s: int(x) for s, x in exact.items()}
    rest = sorted(exact, key=lambda s: (units[s] - exact[s], str(s)))
    for s in rest[:cycle - sum(units.values())]:
        units[s] += 1
    return units


def block_schedule(units: dict[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """(source, block, release, deadline, slot) for one cycle of slots.

    Block i of a source with u of n units may not run before slot i * n / u and
    must run before slot (i + 1) * n / u.  Every slot takes, of the released
    blocks, the one due first.  All deadlines are met, so after any number of
    slots each source is less than one block away from its weight.
    """
    cycle = sum(units.values())
    names = sorted(units, key=lambda s: (s is not None, s))
    waiting = [(0, i, 0) for i in range(len(names))]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    out = []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            release, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * cycle // units[names[i]]), i, block, release))
        deadline, i, block, release = heapq.heappop(ready)
        out.append((names[i], block, release, deadline, slot))
        if block + 1 < units[names[i]]:
            heapq.heappush(waiting, ((block + 1) * cycle // units[names[i]], i, block + 1))
    return out


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 23,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give every row of ``docs`` its place in a stream mixed to ``weights``.

    Each source is shuffled by a seeded hash and cut into blocks of
    ``block_bytes`` of text; a document belongs to the block in which it
    starts.  One cycle of the schedule is worked out for the weights and
    repeats, so placing a block is a lookup, whatever the size of the corpus.
    The table of that cycle has CYCLE rows, or four per source if those are more.

    Returns the columns of ``docs`` in a struct ``row``, and ``block``,
    ``release``, ``deadline`` and ``slot``, all counted from 0 in blocks,
    ``start``, the bytes of the source before the row, and ``place``, a whole
    number that orders the stream.  Every row is placed once.  When a source runs out, the others go on in their proportions.
    Without ``weights``, or for sources they don't name, weights are tempered
    shares of the bytes.  A null text has no bytes but is placed; a null source
    is a source of its own; repeated rows are placed one by one.
    """
    size = (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).cast("long")
    sizes = {r[0]: r[1] for r in docs.groupBy(F.col(source_col).alias("s")).agg(F.sum(size)).collect()}
    spark = docs.sparkSession
    weights = {**tempered_weights(sizes), **(weights or {})}
    weights = {s: weights[s] for s in sizes}
    units = whole_units(weights, max(CYCLE, 4 * len(weights))) if weights else {}
    cycle = spark.createDataFrame(
        [(s, units[s], *rest) for s, *rest in (block_schedule(units) if units else [])],
        "src string, units long, nth long, release0 long, deadline0 long, slot0 long")
    share = spark.createDataFrame([(s, n) for s, n in units.items()], "src string, units long")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("source"),
                       size.alias("size"), shuffle_key(seed, id_col).alias("shuffled"))
    rows = running_total(rows, ["source"], "shuffled", [F.col("size")], {"start": "size"},
                         slice_bits(sum(sizes.values()), 64_000_000))
    rows = (rows.join(F.broadcast(share), F.col("source").eqNullSafe(F.col("src"))).drop("src")
            .withColumn("block", F.expr(f"start div {block_bytes}")))
    at = F.expr("block div units") * sum(units.values())
    rows = rows.join(F.broadcast(cycle.drop("units")), F.col("source").eqNullSafe(F.col("src"))
                     & (F.expr("block % units") == F.col("nth")))
    rows = rows.select("row", "block", *[(F.col(f"{c}0") + at).alias(c) for c in ("release", "deadline", "slot")],
                       "start")
    return rows.withColumn("place", F.expr(f"slot * {block_bytes} + start % {block_bytes}"))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, **options) -> DataFrame:
    """The rows of ``docs``, sorted into the order of the mixed stream."""
    return mix_sources(docs, weights, **options).orderBy("place").select("row.*")
