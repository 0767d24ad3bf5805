"""Models fitted on refined rows with Spark's own aggregates and MLlib.

* :func:`volume_forecast_model` - pooled least squares of next-day log
  volume, solved in closed form from covariance aggregates (one pass,
  combined map-side; no rows leave the executors).
* :func:`direction_classifier` - logistic regression predicting whether
  the next close is higher, trained on earlier dates and scored on the
  most recent ones.
* :func:`symbol_clusters` - k-means over each symbol's return and
  volatility profile.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.indicators import series_window
from candlewick.sources.workdir import checkpoint_root


def volume_forecast_model(silver: DataFrame) -> DataFrame:
    """One row: intercept and coefficients of ``ln(1 + next volume)`` on today's log volume and log 20-row mean.

    With centred sums ``S11, S22, S12`` (regressors) and ``S1y, S2y``
    (regressor-target), the two slopes follow Cramer's rule and the
    intercept passes through the means; ``r2 = (b1 S1y + b2 S2y) / Syy``.
    The output is null when the design is rank-deficient.
    """
    nxt = F.lead("volume").over(series_window())
    rows = silver.select("volume", "volume_sma_20", nxt.alias("_next")).filter(
        F.col("volume").isNotNull() & F.col("volume_sma_20").isNotNull() & F.col("_next").isNotNull()
    )
    pts = rows.select(
        F.log1p(F.col("_next").cast("double")).alias("y"),
        F.log1p(F.col("volume").cast("double")).alias("x1"),
        F.log1p("volume_sma_20").alias("x2"),
    )
    s = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.covar_pop("x1", "x1").alias("s11"), F.covar_pop("x2", "x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"), F.covar_pop("y", "y").alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    full_rank = (F.col("n") >= 3) & (det > F.lit(1e-12) * F.col("s11") * F.col("s22"))
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    solved = s.select(
        "n", "my", "m1", "m2", "s1y", "s2y", "syy",
        F.when(full_rank, b1).alias("b1"), F.when(full_rank, b2).alias("b2"),
    )
    return solved.select(
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("coef_volume"),
        F.col("b2").alias("coef_volume_sma"),
        F.col("n").alias("n_rows"),
        F.when(F.col("syy") > 0, (F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y")) / F.col("syy")).alias("r2"),
    )


def direction_features() -> dict:
    """Scale-free features of a refined row used by the direction classifier."""
    return {
        "trend_20": F.try_divide(F.col("close"), F.col("sma_20")) - 1,
        "trend_50": F.try_divide(F.col("close"), F.col("sma_50")) - 1,
        "trend_200": F.try_divide(F.col("close"), F.col("sma_200")) - 1,
        "macd_rel": F.try_divide(F.col("macd"), F.col("close")),
        "macd_hist_rel": F.try_divide(F.col("macd_histogram"), F.col("close")),
        "rsi": F.col("rsi_14") / 100,
        "band_pos": F.try_divide(F.col("close") - F.col("bollinger_lower"),
                                 F.col("bollinger_upper") - F.col("bollinger_lower")),
        "ret": F.col("daily_return"),
        "vol_ratio": F.col("volume_ratio"),
    }


#: What a feature takes where it is undefined (no volume, no band width): neither high nor low.
NEUTRAL = {"rsi": 0.5, "band_pos": 0.5, "vol_ratio": 1.0}


def direction_examples(silver: DataFrame) -> DataFrame:
    """Labelled rows: features of each refined row, whether the next close is higher, and that close's date.

    Every row with a next bar takes part; undefined features are neutral.
    """
    nxt = F.lead("close").over(series_window())
    features = direction_features()
    known = [F.coalesce(F.nanvl(c, F.lit(None)), F.lit(NEUTRAL.get(k, 0.0))).alias(k) for k, c in features.items()]
    next_date = F.lead("date").over(series_window()).alias("next_date")
    df = silver.select("symbol", "date", "close", *known, nxt.alias("_next"), next_date)
    return df.filter(F.col("_next").isNotNull()).withColumn("label", (F.col("_next") > F.col("close")).cast("double")).drop("_next")


def direction_classifier(silver: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Train on the earlier dates, score the latest ``test_share`` of dates; one metrics row per split.

    Columns: ``split`` (train/test), ``rows``, ``accuracy``, ``base_rate``
    (share of rising next closes), ``auc`` (area under the ROC curve).  Rows
    whose next close falls into the test dates belong to neither split.  No row
    comes back when there is nothing to train on.
    """
    schema = "split string, rows bigint, accuracy double, base_rate double, auc double"
    examples = direction_examples(silver).cache()
    cutoff = examples.agg(
        F.percentile_approx(F.unix_date("date"), 1.0 - test_share, 10_000).alias("d")
    ).first()["d"]
    split = F.when(F.unix_date("next_date") <= F.lit(cutoff), "train").when(F.unix_date("date") > F.lit(cutoff), "test")
    data = examples.withColumn("split", split).filter(F.col("split").isNotNull())
    if data.filter(F.col("split") == "train").isEmpty():
        examples.unpersist()
        return silver.sparkSession.createDataFrame([], schema)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(direction_features()), outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    auc = {}
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    for name in ("train", "test"):
        part = scored.filter(F.col("split") == name)
        auc[name] = evaluator.evaluate(part) if part.limit(1).count() else None
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
    ).collect()
    examples.unpersist()
    rows = [(m["split"], m["rows"], m["accuracy"], m["base_rate"], auc.get(m["split"])) for m in metrics]
    return silver.sparkSession.createDataFrame(rows, schema)


def symbol_profiles(silver: DataFrame, periods_per_year: int = 252) -> DataFrame:
    """Per symbol: annualised mean return and volatility of its daily returns (null where undefined)."""
    return silver.groupBy("symbol").agg(
        F.count("daily_return").alias("n"),
        (F.avg("daily_return") * periods_per_year).alias("mean_return"),
        (F.stddev_samp("daily_return") * math.sqrt(periods_per_year)).alias("volatility"),
    )


def symbol_clusters(silver: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of symbols by standardised (mean return, volatility).

    The per-symbol profiles (one row per symbol) are checkpointed to the
    shared checkpoint folder so k-means iterates over stored rows instead of
    recomputing the refined table on every pass.  A symbol with fewer than two
    returns has no volatility; it stays in the result with a null cluster.
    """
    checkpoint_root(silver.sparkSession)
    every = symbol_profiles(silver).checkpoint(eager=True)
    prof = every.filter(F.col("volatility").isNotNull())
    if prof.isEmpty():
        return every.select("symbol", "n", "mean_return", "volatility", F.lit(None).cast("int").alias("cluster"))
    features = Pipeline(stages=[
        VectorAssembler(inputCols=["mean_return", "volatility"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
    ]).fit(prof).transform(prof)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = kmeans.fit(features)
    clusters = model.transform(features).select("symbol", F.col("cluster").cast("int"))
    return every.join(clusters, "symbol", "left").select("symbol", "n", "mean_return", "volatility", "cluster")
