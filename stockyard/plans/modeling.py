"""Models over the ticker-year statistics, trained with Spark ML.

Both models read one row per ticker (clusters) or per ticker-year (direction),
derived from the daily quotes by the ticker-year aggregation, so their input is
already small relative to the daily rows; training is distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLUSTER_FEATURES = ["mean_return", "return_stddev", "mean_range"]
DIRECTION_FEATURES = ["percent_change", "range_pct", "log_volume"]


def ticker_profiles(stats: DataFrame) -> DataFrame:
    """Per ticker: mean and spread of its yearly percent change and its mean yearly price range (%)."""
    range_pct = F.try_divide(F.col("max_price") - F.col("min_price"), F.col("min_price")) * 100
    return (stats.groupBy("ticker", "name").agg(
        F.avg("percent_change").alias("mean_return"),
        F.coalesce(F.stddev_samp("percent_change"), F.lit(0.0)).alias("return_stddev"),
        F.avg(range_pct).alias("mean_range"),
        F.count(F.lit(1)).alias("years"))
        .where(F.col("mean_return").isNotNull() & F.col("mean_range").isNotNull()))


def ticker_return_clusters(stats: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 100,
                           tol: float = 1e-6) -> DataFrame:
    """Cluster tickers by return and volatility profile with k-means, iterated until centres settle.

    Features are standardised first so that no single scale dominates. Returns
    the ticker, its profile and its ``cluster``; ``k`` shrinks to the number of
    tickers when there are fewer.
    """
    profiles = ticker_profiles(stats)
    n = profiles.count()
    if n == 0:
        return profiles.withColumn("cluster", F.lit(None).cast("int"))
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter, tol=tol,
                    featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return (model.transform(profiles)
            .select("ticker", "name", *CLUSTER_FEATURES, "years", F.col("cluster").cast("int")))


def direction_examples(stats: DataFrame) -> DataFrame:
    """Ticker-year features with the label ``next_year_up``: next year's percent change is positive.

    The label is null for a ticker's last year or when next year's change is null.
    The window holds one ticker's years, a few dozen rows.
    """
    w = Window.partitionBy("ticker").orderBy("year")
    nxt = F.lead("percent_change").over(w)
    nxt_year = F.lead("year").over(w)
    return stats.select(
        "ticker", "year", "percent_change",
        (F.try_divide(F.col("max_price") - F.col("min_price"), F.col("min_price")) * 100).alias("range_pct"),
        F.log1p(F.greatest(F.col("avg_volume"), F.lit(0.0))).alias("log_volume"),
        F.when(nxt.isNotNull() & (nxt_year == F.col("year") + 1), (nxt > 0).cast("double"))
        .alias("next_year_up"))


def next_year_direction_model(stats: DataFrame, train_before: int | None = None,
                              reg_param: float = 0.01) -> DataFrame:
    """Train a logistic regression for ``next_year_up`` and score every ticker-year.

    Trains on labelled ticker-years before ``train_before`` (all labelled years
    when not given). Rows with a missing feature get no score.
    """
    examples = direction_examples(stats)
    complete = examples.dropna(subset=DIRECTION_FEATURES)
    train = complete.where(F.col("next_year_up").isNotNull())
    if train_before is not None:
        train = train.where(F.col("year") < train_before)
    assembler = VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="next_year_up", regParam=reg_param,
                            maxIter=100)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(complete).select(
        "ticker", "year", vector_to_array("probability")[1].alias("probability_up"),
        F.col("prediction").alias("predicted_up"))
    return (examples.join(scored, ["ticker", "year"], "left")
            .select("ticker", "year", "percent_change", "next_year_up", "probability_up", "predicted_up"))
