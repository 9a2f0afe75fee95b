"""Orders, per-group numbering and top-N cuts.

A global order of all pairs shuffles every pair through a range
partitioner; per-group orders only sort within partitions already hashed on
the key, and top-N cuts keep N rows per task before merging, so prefer those
at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.session import checkpoint_root


def global_pair_order(export_weight: str = "export_weight",
                      import_weight: str = "import_weight") -> list[Column]:
    """Export weight, then import weight, both descending with NULLs last,
    then the remaining columns ascending so the order is total."""
    return [F.col(export_weight).desc_nulls_last(), F.col(import_weight).desc_nulls_last(),
            F.col("comm_code").asc_nulls_last(), F.col("year").asc_nulls_last(),
            F.col("export_country").asc_nulls_last(), F.col("import_country").asc_nulls_last()]


def sort_pairs_global(pairs: DataFrame) -> DataFrame:
    """Total order of pairs, heaviest export first (range-partitioned sort)."""
    return pairs.orderBy(*global_pair_order())


def take_ranked(df: DataFrame, order: Sequence[Column], n: int,
                rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``order``, numbered 1..n.

    ``orderBy().limit()`` plans as a per-task top-N followed by a merge of at
    most n rows per task, so nothing larger than n rows moves; the numbering
    then runs over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias(rank_col), *df.columns)


def number_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows of each key group in ``order``.

    A window partitioned by the key would put a whole group in one task, so
    a group holding a large share of the rows would run alone.  Instead all
    rows get a global position in (key, order) from a range-partitioned sort,
    which splits a large group over many partitions; a row's number is its
    position minus its group's first position (a partial aggregate).  Rows
    with equal sort values take consecutive numbers in any order.
    """
    keys = list(keys)
    ranked = global_rank(df, [*[F.col(k).asc_nulls_last() for k in keys], *order], "_gpos")
    firsts = ranked.groupBy(*keys).agg(F.min("_gpos").alias("_gstart"))
    firsts = firsts.select(*[F.col(k).alias(f"_g_{k}") for k in keys], "_gstart")
    same = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    return (ranked.join(firsts, cond, "inner")
            .withColumn(name, F.col("_gpos") - F.col("_gstart") + F.lit(start))
            .drop("_gpos", "_gstart", *[f"_g_{k}" for k in keys]))


def cluster_by_group(df: DataFrame, groups: Sequence[Column],
                     within: Sequence[Column] = ()) -> DataFrame:
    """Range-partition on the ordered group key and sort inside each
    partition: each group sits whole in one partition, and groups are in order
    over all partitions too."""
    return df.repartitionByRange(*groups).sortWithinPartitions(*groups, *within)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank", salt_buckets: int = 16) -> DataFrame:
    """Rows ranked 1..k inside each key group.

    Two phases, so one huge group never sorts in a single task: rows first
    keep their top k inside (group, content-hash bucket), then the at most
    ``k * salt_buckets`` survivors of a group are ranked.
    """
    cols = df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    stage1 = (salted.withColumn("_r", F.row_number().over(w1))
              .filter(F.col("_r") <= k).drop("_r", "_salt"))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (stage1.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .filter(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without a single-task window.

    Rows are range-partitioned on the order and sorted inside partitions;
    each row's number is the count of rows in earlier partitions (a list
    with one entry per partition, so its size is bounded by the partition
    count) plus its position inside its own partition.  The sorted layout
    is checkpointed to the shared folder first, so the counts and the
    positions are read from one materialised layout, also after a lost
    executor.  Fully tied rows take consecutive numbers in any order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    pid = F.spark_partition_id()
    counts = {r[0]: r[1] for r in laid.groupBy(pid.alias("p")).count().collect()}
    offsets, total = {}, 0
    for p in sorted(counts):
        offsets[p] = total
        total += counts[p]
    if not offsets:
        return laid.withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return laid.withColumn(name, (F.element_at(offset_map, pid) + local + 1).cast("bigint"))
