"""Sketches, samples, graph ranking and models over the prospective pairs.

None of these materialise the pair output.  Distinct partner counts merge
HyperLogLog sketches per group, pair shares come from per-group side
counts, the sample draws each pair row with a hash of its content and copy
number, and the ranking iterates over a country graph built from distinct
(group, country) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import KEY
from tradelens.operators.matching import match_partners
from tradelens.session import checkpoint_root


# ------------------------------------------------------------ partner counts

def _partner_side(sides_by_group: DataFrame, other_sketch: DataFrame, name: str) -> DataFrame:
    joined = sides_by_group.join(other_sketch, list(KEY), "inner")
    return (joined.groupBy("country")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias(name)))


def approx_distinct_partners(exporters: DataFrame, importers: DataFrame,
                             lg_k: int = 12) -> DataFrame:
    """Per country: estimated distinct partner countries on each side.

    Each group gets one HyperLogLog sketch of its importer countries and one
    of its exporter countries; a country's estimate is the merged sketch of
    the groups where it takes the other side.  Sketches are mergeable, so
    partial aggregation handles hot groups, and small counts are exact.
    """
    e = exporters.select(*KEY, "country").distinct()
    i = importers.select(*KEY, "country").distinct()
    # Sketch 64-bit hashes of the names: the sketch ignores empty strings,
    # which are names here; NULL names are no partner and stay out.
    item = F.when(F.col("country").isNotNull(), F.xxhash64("country"))
    imp_sketch = i.groupBy(*KEY).agg(F.hll_sketch_agg(item, lg_k).alias("_sk"))
    exp_sketch = e.groupBy(*KEY).agg(F.hll_sketch_agg(item, lg_k).alias("_sk"))
    as_exporter = _partner_side(e, imp_sketch, "importers_est")
    as_importer = _partner_side(i, exp_sketch, "exporters_est").withColumnRenamed(
        "country", "_c")
    both = as_exporter.join(as_importer, F.col("country").eqNullSafe(F.col("_c")), "full")
    return (both.withColumn("country", F.coalesce("country", "_c"))
            .select("country",
                    F.coalesce("importers_est", F.lit(0)).cast("bigint").alias("importers_est"),
                    F.coalesce("exporters_est", F.lit(0)).cast("bigint").alias("exporters_est")))


# ------------------------------------------------------------- pair shares

def country_pair_shares(exporters: DataFrame, importers: DataFrame) -> DataFrame:
    """Exact share of pair rows each country takes part in.

    A country with e rows on the export side of a group with I importer rows
    takes part in e * I pairs there; shares divide by twice the pair count.
    Only per-(group, country) counts and per-group totals are joined.
    """
    def per_country(side: DataFrame) -> DataFrame:
        return side.groupBy(*KEY, "country").agg(F.count(F.lit(1)).alias("n"))
    e, i = per_country(exporters), per_country(importers)
    e_tot = e.groupBy(*KEY).agg(F.sum("n").alias("E"))
    i_tot = i.groupBy(*KEY).agg(F.sum("n").alias("I"))
    as_exp = e.join(i_tot, list(KEY), "inner").select("country", (F.col("n") * F.col("I")).alias("p"))
    as_imp = i.join(e_tot, list(KEY), "inner").select("country", (F.col("n") * F.col("E")).alias("p"))
    per = as_exp.unionByName(as_imp).groupBy("country").agg(F.sum("p").alias("p"))
    total = e_tot.join(i_tot, list(KEY), "inner").agg(F.sum(F.col("E") * F.col("I"))).collect()[0][0]
    if not total:
        return per.select("country", F.lit(0.0).alias("share")).limit(0)
    return per.select("country", (F.col("p") / F.lit(2.0 * total)).alias("share"))


def top_countries(exporters: DataFrame, importers: DataFrame,
                  min_share: float = 0.0075) -> DataFrame:
    """Countries whose share of pair rows is at least ``min_share``."""
    shares = country_pair_shares(exporters, importers)
    return shares.filter(F.col("share") >= min_share).select(
        "country", F.col("share").alias("share_est"))


# ------------------------------------------------------------------ sample

def _unit_hash(seed: int, cols: list[Column]) -> Column:
    """A uniform value in [0, 1) from a 64-bit hash of the seed and cols."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def sample_pairs(exporters: DataFrame, importers: DataFrame, fraction: float = 0.001,
                 seed: int = 7, strategy: str = "salted") -> DataFrame:
    """Bernoulli sample of the pair rows, reproducible for a seed.

    Identical side rows are collapsed with their multiplicity, each collapsed
    pair expands to its copies numbered 1..n, and a copy is kept when the
    hash of the seed, the pair and its number falls below ``fraction``.  The
    draw depends on content only, never on partitioning or task order.
    """
    def collapse(side: DataFrame, n: str) -> DataFrame:
        return side.groupBy(*KEY, "country", "weight").agg(F.count(F.lit(1)).alias(n))
    pairs = match_partners(collapse(exporters, "ne"), collapse(importers, "ni"), strategy)
    with_n = pairs.withColumn("_m", F.col("export_ne") * F.col("import_ni"))
    copies = (with_n
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.ceil(F.col("_m") / F.lit(65536)).cast("bigint") - 1)))
              .withColumn("_j", F.explode(F.sequence(
                  F.col("_chunk") * 65536 + 1, F.least(F.col("_m"), (F.col("_chunk") + 1) * 65536)))))
    cols = [F.col(c) for c in ("comm_code", "year", "export_country", "export_weight",
                               "import_country", "import_weight", "_j")]
    return (copies.filter(_unit_hash(seed, cols) < F.lit(fraction))
            .select("comm_code", "year", "export_country", "export_weight",
                    "import_country", "import_weight"))


# ---------------------------------------------------------------- PageRank

def country_graph(exporters: DataFrame, importers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (countries in any pair) and weighted edges exporter -> importer.

    An edge's weight is the number of distinct groups where the first
    country exports and the second imports; self-pairs make no edge.
    """
    e = exporters.select(*KEY, "country").distinct()
    i = importers.select(*KEY, "country").distinct()
    checkpoint_root(e.sparkSession)
    # Written once: both results and all ranking steps read these few rows.
    linked = (match_partners(e, i).groupBy("export_country", "import_country")
              .agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint())
    edges = (linked.filter(~F.col("export_country").eqNullSafe(F.col("import_country")))
             .select(F.col("export_country").alias("src"), F.col("import_country").alias("dst"), "w"))
    nodes = (linked.select(F.col("export_country").alias("country"))
             .unionByName(linked.select(F.col("import_country").alias("country")))
             .distinct())
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    Each step joins the ranks to the normalised edges and sums per target:
    t(v) = (1 - d) / N + d * sum(r(u) * w(u, v) / W(u)).  The rank mass of
    nodes without out-edges is 1 - sum(t), spread evenly, so a step needs
    one scalar (the sum), not a join with a one-row table.  Each step's
    result is checkpointed to the shared folder, which cuts the lineage, so
    no step recomputes earlier ones; one aggregate per step gives the sum
    and the largest change, and iteration stops once that change is below
    ``tol``.
    """
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("country"), F.lit(0.0).alias("rank"))
    # A NULL country name is a node like any other, so keys match NULL-safely.
    out_w = (edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
             .withColumnRenamed("src", "_src"))
    norm = (edges.join(out_w, F.col("src").eqNullSafe(F.col("_src")))
            .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint())
    ranks = nodes.select("country", F.lit(1.0 / n).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        flow = (ranks.join(norm, F.col("country").eqNullSafe(F.col("src")))
                .groupBy(F.col("dst").alias("_dst"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        t = (ranks.join(flow, F.col("country").eqNullSafe(F.col("_dst")), "left")
             .select("country", F.col("rank").alias("_old"),
                     (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("_t"))
             .checkpoint())
        # One pass gives the sum (for the dangling share) and the extreme
        # changes before that share is added.
        step = F.col("_t") - F.col("_old")
        total, hi, lo = t.agg(F.sum("_t"), F.max(step), F.min(step)).collect()[0]
        share = (1.0 - total) / n
        ranks = t.select("country", (F.col("_t") + F.lit(share)).alias("rank"))
        if max(abs(hi + share), abs(lo + share)) < tol:
            break
    return ranks.select("country", "rank")
