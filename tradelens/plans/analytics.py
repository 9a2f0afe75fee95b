"""Sketch-based reports, samples, graph ranking and models of the pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import analytics as an
from tradelens.operators import sides
from tradelens.operators.ordering import global_rank
from tradelens.operators.records import latest_per_natural_key
from tradelens.operators.validation import valid_records
from tradelens.sources import tables


def _retrade_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = tables.trade_records(spark, data_dir)
    return sides.retrade_exporters(records), sides.retrade_importers(records)


def _current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records as last revised, each delivery counted once."""
    return valid_records(latest_per_natural_key(tables.trade_records(spark, data_dir)))


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_partners(*_retrade_sides(spark, data_dir))


def approx_top_countries(spark: SparkSession, data_dir: str, min_share: float = 0.0075
                         ) -> DataFrame:
    return an.top_countries(*_retrade_sides(spark, data_dir), min_share)


def approx_weight_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000
                            ) -> DataFrame:
    """Per commodity code: exact count, min and max, and approximate
    p50/p90/p99 weights of the valid records (mergeable quantile sketches;
    every returned quantile is a weight that occurs for the code)."""
    v = valid_records(tables.trade_records(spark, data_dir))
    q = F.percentile_approx("weight_kg", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("comm_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("weight_kg").alias("min_weight"),
                 q.alias("_q"), F.max("weight_kg").alias("max_weight"))
            .select("comm_code", "rows", "min_weight", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_weight"))


def sample_pairs(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                 seed: int = 7) -> DataFrame:
    return an.sample_pairs(*_retrade_sides(spark, data_dir), fraction, seed)


def country_trade_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by weighted PageRank of the exporter -> importer graph."""
    nodes, edges = an.country_graph(*_retrade_sides(spark, data_dir))
    ranks = an.pagerank(nodes, edges)
    return global_rank(ranks, [F.col("rank").desc(), F.col("country").asc_nulls_last()], "rank_pos")


def recommend_commodities_for_importer(spark: SparkSession, data_dir: str, k: int = 10
                                       ) -> DataFrame:
    """Commodities each importing country does not import yet, ranked by a
    latent-factor model of import history."""
    from tradelens.operators import models
    history = models.import_history(_current_records(spark, data_dir))
    return models.recommend_commodities(history, k)


def forecast_import_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's import weight per country and commodity, from its trend."""
    from tradelens.operators import models
    history = models.import_history(_current_records(spark, data_dir))
    return models.forecast_next_year(history)
