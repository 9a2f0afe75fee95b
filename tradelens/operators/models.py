"""Models over import history: latent-factor recommendations and trends.

The recommender is Spark MLlib's alternating least squares with implicit
feedback, trained on how many years a country imported a commodity.  The
forecast is a log-scale level per (country, commodity) computed with sums,
beside a least-squares trend, so no series is collected in one place.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_root, saved


def import_history(valid: DataFrame) -> DataFrame:
    """Yearly import weight per (country, comm_code) from typed valid rows."""
    return (valid
            .filter(~F.coalesce(F.col("flow").contains("xport"), F.lit(False)))
            .groupBy(F.col("country_or_area").alias("country"), "comm_code", "year")
            .agg(F.sum("weight_kg").alias("weight")))


def recommend_commodities(history: DataFrame, k: int = 10, rank: int = 8,
                          max_iter: int = 10, reg: float = 0.1, seed: int = 42) -> DataFrame:
    """Top-k commodities per importing country that it has not imported.

    Preference strength is the number of years with imports; scores are
    ALS predictions.  Each country is asked for k plus the largest number of
    commodities any country already imports, so k new ones remain after the
    known ones are removed.  The history is summed up once and saved, as every
    step of the model reads it.
    """
    checkpoint_root(history.sparkSession)
    known = saved(history.filter(F.col("comm_code").isNotNull())
                  .groupBy("country", "comm_code")
                  .agg(F.count_distinct("year").cast("float").alias("strength")), "import-history")
    c_idx = StringIndexer(inputCol="country", outputCol="user").fit(known)
    p_idx = StringIndexer(inputCol="comm_code", outputCol="item").fit(known)
    indexed = p_idx.transform(c_idx.transform(known))
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
              rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(indexed)
    widest = known.groupBy("country").count().agg(F.max("count")).collect()[0][0] or 0
    n_items = len(p_idx.labels)
    recs = model.recommendForAllUsers(min(n_items, k + int(widest)))
    flat = (recs.select(F.col("user").cast("double").alias("user"),
                        F.explode("recommendations").alias("r"))
            .select("user", F.col("r.item").cast("double").alias("item"),
                    F.col("r.rating").cast("double").alias("score")))
    flat = IndexToString(inputCol="user", outputCol="country", labels=c_idx.labels).transform(flat)
    flat = IndexToString(inputCol="item", outputCol="comm_code",
                         labels=p_idx.labels).transform(flat)
    flat = flat.select("country", "comm_code", "score")
    fresh = flat.join(known.select("country", "comm_code"), ["country", "comm_code"], "left_anti")
    w = Window.partitionBy("country").orderBy(F.desc("score"), F.asc("comm_code"))
    return (fresh.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def forecast_next_year(history: DataFrame) -> DataFrame:
    """Next year's weight per (country, comm_code).

    Yearly weights are heavy-tailed, so the forecast is the series' typical
    level on a log scale: exp(mean(log(1 + w))) - 1 over its years
    (negative weights count as 0).  On held-out final years it errs less
    than repeating the last value or the plain mean.  The least-squares
    trend per year is reported beside it.  Everything is a sum per series,
    a partial aggregate.
    """
    x = F.col("year").cast("double")
    y = F.col("weight")
    s = (history.filter(y.isNotNull())
         .groupBy("country", "comm_code")
         .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
              F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
              F.max("year").alias("last_year"), F.max_by(y, x).alias("last_weight"),
              F.avg(F.log1p(F.greatest(y, F.lit(0.0)))).alias("log_level")))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    return s.select("country", "comm_code", F.col("n").cast("int").alias("history_years"),
                    "last_year", (F.col("last_year") + 1).alias("forecast_year"),
                    "last_weight", F.coalesce(slope, F.lit(0.0)).alias("trend_per_year"),
                    F.expm1("log_level").alias("forecast_weight"))
