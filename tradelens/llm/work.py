"""Group labels and row numbers shared by the corpus jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import saved


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected links (a, b).

    Returns (node, component) for every node that is not itself the smallest
    of its component.  Alternates two steps until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    Each round is a few joins on the node, and their number grows with the
    logarithm of the longest chain.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"),
                                               F.least("a", "b").alias("lo")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        seen = state
        both = links.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(
            links.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
        least = both.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("low"))
        handed = (both.where("m > n").join(least, "n")
                  .select(F.col("m").alias("hi"), F.col("low").alias("lo")).distinct())
        least = handed.groupBy("hi").agg(F.min("lo").alias("low"))
        links = saved(handed.join(least, "hi")
                      .select(F.explode(F.array(F.struct("hi", F.col("low").alias("lo")),
                                                F.struct(F.col("lo").alias("hi"),
                                                         F.col("low").alias("lo")))).alias("e"))
                      .select("e.*").where("hi <> lo").distinct(), "links")


def running_total(df: DataFrame, group: list[str], key: str, order: list[Column],
                  amounts: dict[str, Column | str], bits: int) -> DataFrame:
    """Add, for each name in ``amounts``, the sum of that amount over the rows
    before this one in its group, and the group's whole sum as ``<name>_all``.

    ``key`` is a long column, evenly spread over 0 .. 2^62, that leads the
    order; ``order`` breaks its ties.  Its top ``bits`` cut every group into
    slices, so even a group that holds most rows is numbered by many tasks:
    slices are summed first, and rows only need the sums of earlier slices.
    """
    amounts = {n: F.expr(c) if isinstance(c, str) else c for n, c in amounts.items()}
    part = F.shiftright(F.col(key), 62 - bits).alias("_slice")
    rows = df.select("*", part)
    slices = rows.groupBy(*group, "_slice").agg(*[F.sum(c).alias(f"_{n}") for n, c in amounts.items()])
    upto = (Window.partitionBy(*group).orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*group)
    slices = slices.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_slice").alias("_s"),
        *[(F.sum(f"_{n}").over(upto) - F.col(f"_{n}")).alias(f"_{n}_before") for n in amounts],
        *[F.sum(f"_{n}").over(whole).alias(f"{n}_all") for n in amounts])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)],
                  F.col("_slice") == F.col("_s"))
    inside = (Window.partitionBy(*group, "_slice").orderBy(F.col(key), *order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumns({f"_{n}_in": F.sum(c).over(inside) - c for n, c in amounts.items()})
            .join(slices, same)
            .withColumns({n: F.col(f"_{n}_in") + F.col(f"_{n}_before") for n in amounts})
            .drop("_slice", "_s", *[f"_g{i}" for i in range(len(group))],
                  *[f"_{n}_in" for n in amounts], *[f"_{n}_before" for n in amounts]))


def slice_bits(rows: int, per_slice: int = 50_000) -> int:
    """Bits that cut ``rows`` evenly spread rows into slices of about that size."""
    return max(2, min(40, (max(rows, 1) // per_slice).bit_length()))
