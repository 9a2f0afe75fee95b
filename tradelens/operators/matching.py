"""The exporter-importer equi-join and its physical strategies.

Every profile ends in the same step: one output row per (exporter row,
importer row) sharing ``comm_code`` and ``year``.  The join is many-to-many
inside a key group and its output is far larger than its input, so the
physical strategy matters:

* ``salted`` (the default): one plan for every size and skew.  Rows are
  counted per key on both sides, and a key's rows are dealt over a grid of
  cells so that no cell gets more than about ``cell_rows`` rows of a side; most
  keys have one cell.  Identical rows are numbered first, so a group of copies
  spreads over the cells like any other.
* ``merge``: both sides hash-partitioned on the key, sorted and merged.  The output is far larger than the input, so
  spreading it over the shuffle partitions matters more than saving the
  input shuffle; a broadcast join would generate all pairs inside the tasks
  of the (possibly few) scan partitions.  The merge spills, and adaptive
  execution splits skewed key partitions.
* ``shuffle_hash``: both sides hash-partitioned, one side hashed per
  partition (faster, but a hot key's build side must fit in memory).
* ``broadcast_imports`` / ``broadcast_exports``: one side replicated to every
  task, behind a row-count check.  A side over the limit is cut into
  chunks of at most the limit (by a hash of the whole row, so a hot key
  spreads over chunks too), and each chunk is replicated in its own join;
  no single broadcast exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.session import checkpoint_root

STRATEGIES = ("salted", "merge", "shuffle_hash", "broadcast_imports",
              "broadcast_exports")

PAIR_COLUMNS = ("comm_code", "year", "export_country", "export_weight",
                "import_country", "import_weight")

# A side may be replicated only when it has at most this many rows.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def _prefixed(side: DataFrame, prefix: str, key: Sequence[str]) -> DataFrame:
    return side.select(*key, *[F.col(c).alias(f"{prefix}_{c}")
                               for c in side.columns if c not in key])


def side_fits_broadcast(side: DataFrame, max_rows: int) -> bool:
    """Row-count check before a side is replicated to every task."""
    return side.limit(max_rows + 1).count() <= max_rows


def match_partners(exporters: DataFrame, importers: DataFrame,
                   strategy: str = "salted", key: Sequence[str] = KEY,
                   broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
                   cell_rows: int = 10_000) -> DataFrame:
    """Pair every exporter row with every importer row of the same key.

    Side columns other than the key are prefixed with ``export_`` and
    ``import_`` (so ``country`` becomes ``export_country``).  Repeated rows
    and self-pairs stay; nothing is deduplicated.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    key = list(key)
    e = _prefixed(exporters, "export", key)
    i = _prefixed(importers, "import", key)
    if strategy == "salted":
        return _salted_join(e, i, key, cell_rows)
    if strategy == "merge":
        i = i.hint("merge")
    elif strategy == "shuffle_hash":
        i = i.hint("shuffle_hash")
    elif strategy == "broadcast_imports":
        return _replicated_join(e, i, key, broadcast_max_rows, small_is_right=True)
    elif strategy == "broadcast_exports":
        return _replicated_join(i, e, key, broadcast_max_rows, small_is_right=False)
    return e.join(i, key, "inner")


def match_in_order(exporters: DataFrame, importers: DataFrame, key: Sequence[str] = KEY,
                   import_offsets: Sequence[float] = (0.0,), list_rows: int = 200, task_pairs: int = 1_000_000) -> DataFrame:
    """The pairs of ``match_partners`` in total order: export weight, then import
    weight, both descending with NULLs last, then the other columns.

    Each importer counts once per offset, with its weight raised by it.

    Pairs are far more than rows, so they aren't shuffled.  Each exporter goes to
    its place in the order with lists of up to about ``list_rows`` partners, and
    pairs are formed and sorted there, about ``task_pairs`` in a task.  Only
    exporters of a weight that alone has over four times as many go with one
    partner at a time, so that several tasks share that weight.
    """
    key = list(key)
    own = [c for c in importers.columns if c not in key]
    partners = importers.groupBy(*key).agg(F.count(F.lit(1)).alias("_partners"))
    loads = exporters.join(partners, key).groupBy("weight").agg((F.sum("_partners") * len(import_offsets)).alias("pairs"))
    total, busy = loads.agg(F.sum("pairs"), F.collect_list(F.when(F.col("pairs") > 4 * task_pairs, F.struct("weight")))).first()
    busy = [w for w, in busy]

    # Copies are numbered, so that they don't all end up in one list.
    copies = repeat_rows(importers.groupBy(*key, *own).agg(F.count(F.lit(1)).alias("_n")).join(partners, key), "_n", "_copy")
    lists = (copies.groupBy(*key, F.pmod(F.xxhash64(*own, "_copy"), F.ceil(F.col("_partners") / list_rows)).alias("_list"))
             .agg(F.sort_array(F.collect_list(F.struct(*own))).alias("partners")).drop("_list"))
    met = match_partners(exporters, lists, key=key, cell_rows=500)
    columns = [c for c in met.columns if c != "import_partners"]

    def raised(partner: Column) -> Column:
        """The partner once per offset."""
        return F.array(*[partner.withField("weight", partner["weight"] + o) if o else partner for o in import_offsets])

    weight = F.col("export_weight") + 0.0  # -0.0 is 0.0
    alone = F.when(weight.isNull(), None in busy).otherwise(weight.isin([w for w in busy if w is not None]))
    met = met.withColumn("_alone", alone).select(*columns, "_alone", F.explode(
        F.when(F.col("_alone"), F.transform(F.flatten(F.transform("import_partners", raised)), lambda x: F.array(x)))
        .otherwise(F.array("import_partners"))).alias("_with"))
    # A list per column takes less space than a list of rows.
    met = met.select(*columns, "_alone", *[F.col("_with")[c].alias(f"import_{c}") for c in own])
    rest = [c for c in met.columns if c not in ("export_weight", "import_weight", "_alone")]

    def place(c: str) -> Column:
        return F.when(F.col("_alone"), F.col(c) if c in columns else F.col(c)[0])

    return (met.repartitionByRange(max(1, -(-(total or 0) // task_pairs)), F.col("export_weight").desc_nulls_last(),
                                   place("import_weight").desc_nulls_last(), *[place(c).asc_nulls_last() for c in rest])
            .select(*columns, "_alone", F.explode(F.arrays_zip(*[F.col(f"import_{c}").alias(c) for c in own])).alias("_one"))
            .select(*columns, F.explode(F.when(F.col("_alone"), F.array("_one")).otherwise(raised(F.col("_one")))).alias("_one"))
            .select(*columns, *[F.col("_one")[c].alias(f"import_{c}") for c in own])
            .sortWithinPartitions(F.col("export_weight").desc_nulls_last(), F.col("import_weight").desc_nulls_last(),
                                  *[F.col(c).asc_nulls_last() for c in rest]))


def match_keyed_table(table: DataFrame, importers: DataFrame, key: Sequence[str] = KEY,
                      busy_rows: int = 100_000) -> DataFrame:
    """Pair importers with the rows of a table that is stored in buckets of ``key``.

    Importers are shuffled to the table's buckets; the table is read where it
    lies.  One key then stays in one task, so keys with more than ``busy_rows``
    rows on a side are paired by the salted join instead.
    """
    key = list(key)
    checkpoint_root(table.sparkSession)
    counts = [side.groupBy(*key).count().filter(F.col("count") > busy_rows).select(*key) for side in (table, importers)]
    busy = counts[0].union(counts[1]).distinct().checkpoint()
    some = not busy.isEmpty()
    quiet = importers.join(busy, key, "left_anti") if some else importers
    pairs = _prefixed(table, "export", key).join(_prefixed(quiet, "import", key).hint("merge"), key)
    if some:
        pairs = pairs.unionByName(match_partners(table.join(busy, key, "left_semi"), importers.join(busy, key, "left_semi")))
    return pairs


def _replicated_join(big: DataFrame, small: DataFrame, key: list[str], max_rows: int,
                     small_is_right: bool) -> DataFrame:
    """Join with ``small`` replicated, in chunks of at most ``max_rows`` rows."""
    def one(part: DataFrame) -> DataFrame:
        joined = big.join(F.broadcast(part), key, "inner")
        cols = ([*key, *[c for c in big.columns if c not in key],
                 *[c for c in part.columns if c not in key]] if small_is_right else
                [*key, *[c for c in part.columns if c not in key],
                 *[c for c in big.columns if c not in key]])
        return joined.select(*cols)
    if side_fits_broadcast(small, max_rows):
        return one(small)
    # Hash buckets hold about rows / chunks rows each; twice the minimal
    # number of chunks keeps every one comfortably under the limit.
    chunks = 2 * -(-small.count() // max_rows)
    bucket = F.pmod(F.xxhash64(*small.columns), F.lit(chunks))
    out = None
    for c in range(chunks):
        part = one(small.filter(bucket == c))
        out = part if out is None else out.unionByName(part)
    return out


def _salted_join(e: DataFrame, i: DataFrame, key: list[str], cell_rows: int) -> DataFrame:
    e_cols = [c for c in e.columns if c not in key]
    i_cols = [c for c in i.columns if c not in key]
    # Partial aggregates, so copies and hot keys combine before the shuffle.
    e1 = e.groupBy(*key, *e_cols).agg(F.count(F.lit(1)).alias("_n"))
    i1 = i.groupBy(*key, *i_cols).agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("bigint")
    grid = (e1.select(*key, F.col("_n").alias("_e"), zero.alias("_i"))
            .unionByName(i1.select(*key, zero.alias("_e"), F.col("_n").alias("_i")))
            .groupBy(*key)
            .agg(F.ceil(F.sum("_e") / cell_rows).alias("_e_cells"),
                 F.ceil(F.sum("_i") / cell_rows).alias("_i_cells"))
            .filter((F.col("_e_cells") > 0) & (F.col("_i_cells") > 0)))

    def dealt(side: DataFrame, cols: list[str], own: str, other: str) -> DataFrame:
        """Each row in one cell along its own side, and in all along the other."""
        copies = repeat_rows(side.join(grid, key), "_n", "_copy")
        return (copies
                .withColumn(own, F.pmod(F.xxhash64(*cols, "_copy"), F.col(f"{own}_cells")))
                .withColumn(other, F.explode(F.sequence(zero, F.col(f"{other}_cells") - 1)))
                .select(*key, *cols, "_e", "_i"))

    joined = dealt(e1, e_cols, "_e", "_i").join(
        dealt(i1, i_cols, "_i", "_e").hint("merge"), [*key, "_e", "_i"], "inner")
    return joined.select(*key, *e_cols, *i_cols)


def repeat_rows(df: DataFrame, count_col: str, number_col: str | None = None,
                chunk: int = 65_536) -> DataFrame:
    """Repeat each row ``count_col`` times, then drop that column.

    ``number_col`` numbers the copies from 0.  The repetition runs in two
    levels (chunks, then rows within a chunk), so no single generated array
    holds more than ``chunk`` elements however large the multiplicity.
    """
    n = F.col(count_col).cast("bigint")
    c = F.lit(chunk).cast("bigint")
    zero = F.lit(0).cast("bigint")
    with_chunks = df.withColumn("_chunk", F.explode(F.sequence(zero, F.ceil(n / c).cast("bigint") - 1)))
    size = F.least(c, n - F.col("_chunk") * c)
    repeated = with_chunks.withColumn("_rep", F.explode(F.sequence(zero, size - 1)))
    if number_col:
        repeated = repeated.withColumn(number_col, F.col("_chunk") * c + F.col("_rep"))
    return repeated.drop("_chunk", "_rep", count_col)
