"""Forecast movie popularity and cluster the popularity curves of the opening weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marquee.schema import NOW_PLAYING
from marquee.session import run_concurrently
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse

_TREND_DAYS = 14
# Ridge penalty that shrinks the slope of short histories. With five consecutive days it is halved.
_SLOPE_DAMPING = 10.0
# Clamp log values to this magnitude so that exp() returns a positive, finite double.
_LOG_LIMIT = 700.0
# A single k-means run occasionally converges to a poor local optimum.
_KMEANS_STARTS = 3


def daily_popularity(snapshots: DataFrame) -> DataFrame:
    """Average positive popularity across countries into one `value` per movie and `day`."""
    positive = snapshots.filter(F.col("popularity") > 0)
    by_day = positive.groupBy("movie_id", F.col("now_playing_date").alias("day"))
    return by_day.agg(F.avg("popularity").alias("value"))


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-movie range window between two day offsets. Expects at most one row per day."""
    return (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(start, end)
    )


def _weekday_effects(history: DataFrame) -> Column:
    """Return an array of each weekday's mean log deviation from the 7-day average, Monday first."""
    week_window = _day_range_window(-3, 3)
    level = F.log("value")
    deviation = F.when(
        F.count("*").over(week_window) == 7, level - F.avg(level).over(week_window)
    )
    deviations_df = history.select(
        F.weekday("day").alias("weekday"), deviation.alias("excess")
    )
    effects = dict(deviations_df.groupBy("weekday").agg(F.avg("excess")).collect())
    return F.lit([effects.get(weekday) or 0.0 for weekday in range(7)])


def _with_trend(levels: DataFrame) -> DataFrame:
    """Add the rolling `slope`, its shrinkage factor (`doubt`) and fitted minus actual (`gap`)."""
    trend_window = _day_range_window(1 - _TREND_DAYS, 0)
    day = F.unix_date("day").cast("double")
    level = F.col("level")
    terms = {"n": F.lit(1), "x": day, "y": level, "xx": day * day, "xy": day * level}
    rolling_sums = levels.withColumns(
        {name: F.sum(term).over(trend_window) for name, term in terms.items()}
    )

    n, x, y, xx, xy = map(F.col, terms)
    denominator = xx - x * x / n + _SLOPE_DAMPING
    slope = (xy - x * y / n) / denominator
    gap = y / n + slope * (day - x / n) - level
    trend_columns = {"slope": slope, "doubt": _SLOPE_DAMPING / denominator, "gap": gap}
    return rolling_sums.withColumns(trend_columns).drop(*terms)


def _fit_least_squares(
    training_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit ordinary least squares and return the prediction column, or 0 without training rows.

    One aggregation builds the normal equations, whose size depends only on the number of features.
    """
    products = [F.sum(a * b) for a in features for b in (*features, target)]
    sums = np.nan_to_num(np.array(training_df.agg(*products).first(), float)).reshape(
        len(features), -1
    )
    weights, *_ = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)
    return sum(float(weight) * feature for weight, feature in zip(weights, features))


def forecast(history: DataFrame, origin: date, days: int) -> DataFrame:
    """Forecast the days after `origin` for the movies that have a daily value on that date.

    Log popularity is adjusted for weekday seasonality and extrapolated along the movie's recent
    trend. A linear regression over the history of all movies estimates how much trends persist.
    """
    history = checkpointed(history.filter(F.col("day") <= origin))
    effects = _weekday_effects(history)
    level, horizon = F.col("level"), F.col("ahead")
    trends = _with_trend(
        history.withColumn("level", F.log("value") - effects[F.weekday("day")])
    )
    features = [
        horizon * F.col("slope"),
        horizon * F.col("doubt"),
        horizon.cast("double"),
        F.col("gap"),
    ]

    outcome = F.struct(F.col("day").alias("later_day"), level.alias("later_level"))
    with_outcomes = trends.withColumn(
        "later", F.collect_list(outcome).over(_day_range_window(1, days))
    )
    training_df = with_outcomes.select("*", F.inline("later"))
    training_df = training_df.withColumn("ahead", F.datediff("later_day", "day"))
    predicted_change = _fit_least_squares(
        training_df, features, F.col("later_level") - level
    )

    horizons = F.explode(F.sequence(F.lit(1), F.lit(days)))
    scoring_df = trends.filter(F.col("day") == origin).withColumn("ahead", horizons)
    forecast_date = F.date_add("day", horizon)
    log_forecast = level + predicted_change + effects[F.weekday(forecast_date)]
    clamped = F.greatest(F.least(log_forecast, F.lit(_LOG_LIMIT)), F.lit(-_LOG_LIMIT))
    return scoring_df.select(
        "movie_id",
        forecast_date.alias("forecast_date"),
        F.exp(clamped).alias("forecast"),
    )


def forecast_popularity(
    spark: SparkSession, root: str, day: date, days: int = 7
) -> DataFrame:
    """Return the popularity forecast as of `day`, joined with the `actual` values."""
    daily = daily_popularity(Warehouse(spark, root).read(NOW_PLAYING))
    holdout = daily.filter(
        F.col("day").between(day + timedelta(1), day + timedelta(days))
    )
    actuals = holdout.toDF("movie_id", "forecast_date", "actual")
    joined = forecast(daily, day, days).join(
        actuals, ["movie_id", "forecast_date"], "left"
    )
    return joined.select("movie_id", "forecast_date", "actual", "forecast")


def opening_curves(daily: DataFrame) -> DataFrame:
    """Return each movie's mean popularity in weeks 2 and 3 as ratios to week 1."""
    first_day = F.min("day").over(Window.partitionBy("movie_id"))
    with_week = daily.withColumn("week", F.floor(F.datediff("day", first_day) / 7) + 1)
    week_1, week_2, week_3 = (
        F.avg(F.when(F.col("week") == n, F.col("value"))) for n in (1, 2, 3)
    )
    ratios = (week_2 / week_1).alias("change_2"), (week_3 / week_1).alias("change_3")
    return with_week.groupBy("movie_id").agg(*ratios).dropna()


def cluster_popularity_curves(
    spark: SparkSession, root: str, clusters: int = 3
) -> DataFrame:
    """Cluster movies by their first three weeks, using k-means on the log popularity ratios.

    Clusters are numbered from the fastest to the slowest decline in popularity.
    """
    daily = daily_popularity(Warehouse(spark, root).read(NOW_PLAYING))
    curves = checkpointed(opening_curves(daily))
    if curves.isEmpty():
        return curves.withColumn("cluster", F.lit(0))

    log_ratios = F.array(F.log("change_2"), F.log("change_3"))
    features_df = curves.withColumn("features", array_to_vector(log_ratios))
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(k=clusters, seed=seed, solver="row") for seed in range(_KMEANS_STARTS)
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    cluster_ranks = np.argsort(
        np.argsort([centroid.sum() for centroid in best_model.clusterCenters()])
    )
    cluster = F.lit(cluster_ranks.tolist())[F.col("prediction")]
    return best_model.transform(features_df).select(
        *curves.columns, cluster.alias("cluster")
    )
