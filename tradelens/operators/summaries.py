"""Summaries of sides and pairs that avoid materialising the pairs.

Pair counts and weight sums per group follow from per-side counts and sums
(pairs = exporters x importers), so these reports aggregate each side first
(partial aggregates, combined map-side) and join only the small per-group
or per-country results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.functions import side_of_flow
from tradelens.operators.matching import match_partners
from tradelens.operators.ordering import global_rank, top_k_per_group
from tradelens.operators.validation import valid_line_rows, valid_records


def side_counts(exporters: DataFrame, importers: DataFrame,
                joinable_only: bool = False) -> DataFrame:
    """Per key group: exporter rows, importer rows and their product.

    With ``joinable_only``, groups with a NULL key part are left out: an
    equi-join never pairs them, so they add no pairs.
    """
    if joinable_only:
        def joinable(df: DataFrame) -> DataFrame:
            return df.filter(F.col("comm_code").isNotNull() & F.col("year").isNotNull())
        exporters, importers = joinable(exporters), joinable(importers)
    tagged = (exporters.select(*KEY, F.lit(1).alias("e"), F.lit(0).alias("i"))
              .unionByName(importers.select(*KEY, F.lit(0).alias("e"), F.lit(1).alias("i"))))
    return (tagged.groupBy(*KEY)
            .agg(F.sum("e").cast("bigint").alias("exporters"),
                 F.sum("i").cast("bigint").alias("importers"))
            .withColumn("pairs", F.col("exporters") * F.col("importers")))


def group_partners(records: DataFrame) -> DataFrame:
    """Per commodity and year, exporter and importer lists, heaviest first.

    Each list holds one (country, weight) struct per valid row, sorted by
    weight descending then country; a side with no rows gives an empty list.
    """
    v = valid_records(records)
    is_export = side_of_flow(F.col("flow")) == "Export"
    # Sort key: weight descending, then country ascending with NULLs last.
    item = F.struct((-F.col("weight_kg")).alias("k"),
                    F.col("country_or_area").isNull().alias("k2"),
                    F.col("country_or_area").alias("country"),
                    F.col("weight_kg").alias("weight"))

    def side_list(cond: Column) -> Column:
        arr = F.sort_array(F.collect_list(F.when(cond, item)))
        return F.transform(arr, lambda x: F.struct(x["country"].alias("country"),
                                                   x["weight"].alias("weight")))
    return (v.groupBy("comm_code", "year")
            .agg(side_list(is_export).alias("exporters"), side_list(~is_export).alias("importers"))
            .withColumn("n_exporters", F.size("exporters"))
            .withColumn("n_importers", F.size("importers")))


def flow_statistics(lines: DataFrame) -> DataFrame:
    """Per-group exporter, importer and pair counts of the validating job,
    plus one summary row (NULL key) with totals, line and valid counts."""
    rows = valid_line_rows(lines)
    groups = side_counts(rows.filter(F.col("side") == "Export"),
                         rows.filter(F.col("side") == "Import"))
    per_group = groups.select(*KEY, "exporters", "importers", "pairs",
                              F.lit(None).cast("bigint").alias("lines"),
                              F.lit(None).cast("bigint").alias("valid"))
    from_groups = groups.select(F.col("exporters"), F.col("importers"), F.col("pairs"),
                                F.lit(0).cast("bigint").alias("lines"))
    from_lines = lines.select(F.lit(0).cast("bigint").alias("exporters"),
                              F.lit(0).cast("bigint").alias("importers"),
                              F.lit(0).cast("bigint").alias("pairs"),
                              F.lit(1).cast("bigint").alias("lines"))
    summary = (from_groups.unionByName(from_lines)
               .agg(F.sum("exporters").alias("exporters"), F.sum("importers").alias("importers"),
                    F.sum("pairs").alias("pairs"), F.sum("lines").alias("lines"))
               .select(F.lit(None).cast("string").alias("comm_code"),
                       F.lit(None).cast("int").alias("year"),
                       F.coalesce("exporters", F.lit(0)).cast("bigint").alias("exporters"),
                       F.coalesce("importers", F.lit(0)).cast("bigint").alias("importers"),
                       F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                       (F.coalesce("exporters", F.lit(0)) + F.coalesce("importers", F.lit(0)))
                       .cast("bigint").alias("valid")))
    return per_group.unionByName(summary)


def group_fanout_report(exporters: DataFrame, importers: DataFrame) -> DataFrame:
    """Groups ranked by pair count, with each group's share of all pairs."""
    groups = side_counts(exporters, importers)
    total = groups.agg(F.sum("pairs")).collect()[0][0] or 0
    share = (F.col("pairs") / F.lit(float(total))) if total else F.lit(None).cast("double")
    ranked = global_rank(groups.withColumn("share", share),
                         [F.col("pairs").desc(), F.col("comm_code").asc_nulls_last(), F.col("year").asc_nulls_last()])
    return ranked.select(*KEY, "exporters", "importers", "pairs", "share", "rank")


def yearly_match_summary(exporters: DataFrame, importers: DataFrame) -> DataFrame:
    """Per year: commodities with both sides, distinct countries per side,
    and the pair count, all from per-group and per-year aggregates."""
    groups = side_counts(exporters, importers, joinable_only=True)
    per_year = (groups.groupBy("year")
                .agg(F.count_if((F.col("exporters") > 0) & (F.col("importers") > 0))
                     .cast("bigint").alias("commodities"),
                     F.sum("pairs").cast("bigint").alias("pairs")))
    tagged = (exporters.select("year", "country", F.lit(True).alias("is_e"))
              .unionByName(importers.select("year", "country", F.lit(False).alias("is_e"))))
    countries = (tagged.groupBy("year")
                 .agg(F.count_distinct(F.when(F.col("is_e"), F.col("country")))
                      .alias("exporter_countries"),
                      F.count_distinct(F.when(~F.col("is_e"), F.col("country")))
                      .alias("importer_countries")))
    return (countries.join(per_year, "year", "left")
            .fillna(0, ["commodities", "pairs"])
            .select("year", "commodities", "exporter_countries", "importer_countries", "pairs"))


def country_side_totals(exporters: DataFrame, importers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per group and country: rows and the sum of non-null weights."""
    def agg(side: DataFrame) -> DataFrame:
        return (side.groupBy(*KEY, "country")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.coalesce(F.sum("weight"), F.lit(0.0)).alias("w")))
    return agg(exporters), agg(importers)


def country_pair_affinity(exporters: DataFrame, importers: DataFrame,
                          strategy: str = "salted") -> DataFrame:
    """Per (exporter country, importer country): linking groups, pair rows
    and weight sums, from per-country totals rather than the pair rows."""
    e, i = country_side_totals(exporters, importers)
    linked = match_partners(e, i, strategy)
    return (linked
            .groupBy("export_country", "import_country")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.sum(F.col("export_n") * F.col("import_n")).cast("bigint").alias("pairs"),
                 F.sum(F.col("export_w") * F.col("import_n")).alias("export_weight"),
                 F.sum(F.col("import_w") * F.col("export_n")).alias("import_weight")))


def country_year_totals(records: DataFrame) -> DataFrame:
    """Per reporting country, year and side: commodities, rows, weight and
    USD value of the valid records."""
    v = valid_records(records).withColumn("side", side_of_flow(F.col("flow")))
    return (v.groupBy("country_or_area", "year", "side")
            .agg(F.count_distinct("comm_code").alias("commodities"),
                 F.count(F.lit(1)).alias("rows"),
                 F.sum("weight_kg").alias("weight"),
                 F.sum(F.col("trade_usd").cast("decimal(38,0)")).cast("decimal(38,0)")
                 .alias("trade_usd")))


def most_frequent_country(side: DataFrame) -> str | None:
    """The country with the most rows on a side (ties by name)."""
    top = (side.groupBy("country").count()
           .orderBy(F.desc("count"), F.asc("country")).limit(1).collect())
    return top[0][0] if top else None


def partner_recommendations(own: DataFrame, others: DataFrame, own_prefix: str,
                            other_prefix: str) -> DataFrame:
    """For one country's rows (``own``), the partners of the other side in
    each of its groups, heaviest first.

    One row per (group, partner country): the partner's largest weight in
    the group and the country's own largest weight there, ranked within the
    group by partner weight descending (NULLs last), then partner name.
    """
    mine = own.groupBy(*KEY).agg(F.max("weight").alias(f"{own_prefix}_weight"))
    theirs = (others.groupBy(*KEY, "country")
              .agg(F.max("weight").alias(f"{other_prefix}_weight"))
              .withColumnRenamed("country", f"{other_prefix}_country"))
    joined = theirs.join(mine, list(KEY), "inner")
    w = Window.partitionBy(*KEY).orderBy(F.col(f"{other_prefix}_weight").desc_nulls_last(),
                                         F.col(f"{other_prefix}_country").asc_nulls_last())
    return joined.withColumn("rank", F.row_number().over(w).cast("int"))


def top_pairs_per_group(exporters: DataFrame, importers: DataFrame, k: int = 10,
                        strategy: str = "salted") -> DataFrame:
    """The k heaviest pairs of each group, ranked 1..k.

    Only pairs with both weights count.  The order is export weight, import
    weight (both descending), exporter, importer; so a pair of the top k is
    always made of a top-k exporter and a top-k importer of its group, and
    only those k x k candidates per group are joined.
    """
    e = exporters.filter(F.col("weight").isNotNull())
    i = importers.filter(F.col("weight").isNotNull())
    e_top = top_k_per_group(e, KEY, [F.col("weight").desc(), F.col("country").asc_nulls_last()], k, "_r")
    i_top = top_k_per_group(i, KEY, [F.col("weight").desc(), F.col("country").asc_nulls_last()], k, "_r")
    cand = match_partners(e_top.drop("_r"), i_top.drop("_r"), strategy)
    order = [F.col("export_weight").desc(), F.col("import_weight").desc(),
             F.col("export_country").asc_nulls_last(), F.col("import_country").asc_nulls_last()]
    w = Window.partitionBy(*KEY).orderBy(*order)
    return (cand.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select(*KEY, "rank", "export_country", "export_weight",
                    "import_country", "import_weight"))


def years_traded(side: DataFrame) -> DataFrame:
    """Per commodity and country of a side, its distinct years in order."""
    return (side.where("comm_code is not null and year is not null").groupBy("comm_code", "country")
            .agg(F.sort_array(F.collect_set("year")).alias("years")))


def pairing_triples(exporters: DataFrame, importers: DataFrame, min_years: int = 1,
                    strategy: str = "salted") -> DataFrame:
    """Each (comm_code, exporter, importer) that pairs in at least ``min_years``
    distinct years, with those ``years`` in order.

    Countries meet once per commodity with all their years, so pairs of single
    years are neither formed nor shuffled.  A country with fewer years of its
    own can't have enough in common with another.
    """
    e, i = (years_traded(side).where(F.size("years") >= min_years) for side in (exporters, importers))
    # A generator's result is worked out once, however often it is used.
    common = F.explode(F.array(F.array_intersect("export_years", "import_years"))).alias("years")
    return (match_partners(e, i, strategy, key=("comm_code",))
            .select("comm_code", "export_country", "import_country", common).where(F.size("years") >= min_years))


def first_pairing_year(exporters: DataFrame, importers: DataFrame) -> int | None:
    """The smallest year of any pair, from the groups that have both sides."""
    both = exporters.select(*KEY).distinct().join(importers.select(*KEY), list(KEY), "left_semi")
    return both.agg(F.min("year")).first()[0]


def new_partners_by_year(triples: DataFrame, first_year: int | None) -> DataFrame:
    """Triples that pair in a year but not in the year before.

    ``first_year`` is the smallest year of the pairs; its triples are left out,
    since nothing is known before them.  ``first_seen`` marks a triple's first
    year at all.  NULL country texts compare equal.
    """
    new = F.filter("years", lambda y: (y > F.lit(first_year).cast("int")) & ~F.array_contains("years", y - 1))
    return (triples.select("comm_code", F.explode(new).alias("year"), "export_country", "import_country",
                           F.col("years")[0].alias("_first"))
            .withColumn("first_seen", F.col("year") == F.col("_first")).drop("_first"))


def _longest_run(years: str) -> Column:
    """Length of the longest stretch of consecutive years in an ordered list."""
    def longer(seen: Column, year: Column) -> Column:
        run = F.when(year == seen["last"] + 1, seen["run"] + 1).otherwise(1)
        return F.struct(year.alias("last"), run.alias("run"), F.greatest(seen["best"], run).alias("best"))

    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))
    return F.aggregate(years, start, longer, lambda seen: seen["best"])


def partner_persistence(triples: DataFrame, min_years: int = 5) -> DataFrame:
    """Triples that pair in at least ``min_years`` distinct years, with the
    first and last year and the longest run of consecutive years."""
    return (triples.where(F.size("years") >= min_years)
            .select("comm_code", "export_country", "import_country", F.size("years").alias("years"),
                    F.col("years")[0].alias("first_year"), F.element_at("years", -1).alias("last_year"),
                    _longest_run("years").alias("longest_run")))


def heaviest_pairs(exporters: DataFrame, importers: DataFrame, n: int,
                   strategy: str = "salted") -> DataFrame:
    """The candidate pairs that can be among the first n of the global order
    (export weight, import weight, both descending with NULLs last, then
    code, year, exporter, importer).

    If at least n exporters that have partners weigh ``t`` or more, every
    pair of a lighter exporter has n pairs before it, so exporters below
    ``t`` are dropped; and a pair whose importer is not among the n heaviest
    of its group has n pairs of the same exporter before it.  The join then
    only sees those candidates instead of producing every pair.
    """
    partnered = exporters.join(importers.select(*KEY).distinct(), list(KEY), "left_semi")
    weights = partnered.filter(F.col("weight").isNotNull()).select("weight")
    top = weights.orderBy(F.desc("weight")).limit(n).agg(
        F.min("weight").alias("t"), F.count(F.lit(1)).alias("k")).collect()[0]
    if top["k"] == n:
        partnered = partnered.filter(F.col("weight") >= F.lit(top["t"]))
    order = [F.col("weight").desc_nulls_last(), F.col("country").asc_nulls_last()]
    heavy_importers = top_k_per_group(importers, KEY, order, n, "_r").drop("_r")
    return match_partners(partnered, heavy_importers, strategy)


def leading_groups(exporters: DataFrame, importers: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Keys of the first groups in ``order`` that together yield ``n`` pairs or
    more: at most n rows, since each of them yields a pair."""
    first = (side_counts(exporters, importers, joinable_only=True).filter(F.col("pairs") > 0)
             .orderBy(*order).limit(n))
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (first.withColumn("_before", F.coalesce(F.sum("pairs").over(earlier), F.lit(0)))
            .filter(F.col("_before") < n).select(*KEY))


def salt_plan(exporters: DataFrame, importers: DataFrame, m: int) -> DataFrame:
    """Per key that yields pairs: the fewest parts of each side, given those
    of the other, that keep every cell of parts at ``m`` pairs or fewer.

    Importers are cut for exporter parts of about sqrt(m) rows, larger if the
    importers are few; exporters are then cut as little as that allows.
    """
    counts = (side_counts(exporters, importers, joinable_only=True).filter(F.col("pairs") > 0)
              .select(*KEY, "exporters", "importers", "pairs"))
    largest = f"least(exporters, greatest({math.isqrt(m)}, {m} div importers))"
    return (counts
            .withColumn("_e", F.expr(f"ceil(exporters / ceil(exporters / {largest}))"))
            .withColumn("import_salts", F.expr(f"ceil(importers / least(importers, {m} div _e))"))
            .withColumn("_i", F.expr("ceil(importers / import_salts)"))
            .withColumn("export_salts", F.expr(f"ceil(exporters / least(exporters, {m} div _i))"))
            .select(*KEY, "exporters", "importers", "pairs", "export_salts", "import_salts",
                    (F.expr("ceil(exporters / export_salts)") * F.col("_i")).alias("max_cell_pairs")))
