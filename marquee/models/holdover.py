"""Predict which movies a country's cinemas will hold over for another week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.schema import MOVIE, NOW_PLAYING
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse

HORIZON_DAYS = 7

# Cap on the days-listed and days-since-release features. Larger values add no signal.
_AGE_CAP_DAYS = 60


def _build_features(snapshots: DataFrame, movies: DataFrame) -> DataFrame:
    """Build each snapshot's point-in-time features (`inputs`) and its `label` from a week later."""
    day = F.col("now_playing_date")
    # A movie has at most one snapshot per calendar day in a country.
    history_window = Window.partitionBy("movie_id", "country_id").orderBy(
        F.unix_date(day)
    )
    log_popularity = F.log(F.when(F.col("popularity") > 0, F.col("popularity")))
    level = F.last(log_popularity, ignorenulls=True).over(history_window)
    days_listed = F.least(
        F.datediff(day, F.min(day).over(history_window)), F.lit(_AGE_CAP_DAYS)
    )
    change_since_opening = level - F.first(log_popularity, ignorenulls=True).over(
        history_window
    )
    days_since_release = F.least(
        F.greatest(F.datediff(day, "release_date"), F.lit(0)), F.lit(_AGE_CAP_DAYS)
    )
    features = [
        level,
        level.isNull(),
        change_since_opening,
        change_since_opening / (days_listed + HORIZON_DAYS),
        level - F.max(log_popularity).over(history_window),
        days_listed,
        F.log1p(days_listed),
        days_since_release,
        F.col("release_date").isNull(),
        F.weekday(day) >= 4,
    ]
    with_release_date = snapshots.join(
        movies.select("movie_id", "release_date"), "movie_id", "left"
    )
    return with_release_date.select(
        *NOW_PLAYING.key,
        F.array(*(F.coalesce(x.cast("double"), F.lit(0.0)) for x in features)).alias(
            "inputs"
        ),
        F.count("*")
        .over(history_window.rangeBetween(HORIZON_DAYS, HORIZON_DAYS))
        .alias("label"),
    )


def holdover_probabilities(
    snapshots: DataFrame, movies: DataFrame, day: date
) -> DataFrame:
    """Predict the `probability` that each movie listed on `day` is listed again a week later.

    Trains a logistic regression on the snapshots whose outcome was known as of `day`. Snapshots
    whose country was not loaded a week later have no valid label and are excluded from training.
    """
    snapshot_date = F.col("now_playing_date")
    history = snapshots.filter(snapshot_date <= day)
    features_df = checkpointed(_build_features(history, movies))
    features_df = features_df.withColumn("features", array_to_vector(F.col("inputs")))
    labeled_keys = history.select(
        "country_id", (snapshot_date - HORIZON_DAYS).alias("now_playing_date")
    ).distinct()
    training_df = features_df.join(
        checkpointed(labeled_keys), labeled_keys.columns, "left_semi"
    )

    scoring_df = features_df.filter(snapshot_date == day)
    if training_df.isEmpty():
        return scoring_df.select(
            "movie_id", "country_id", F.lit(0.5).alias("probability")
        )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        training_df
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(scoring_df).select("movie_id", "country_id", probability)


def predict_holdover(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Return holdover predictions as of `day`, joined with the actual outcome `still_listed`."""
    warehouse = Warehouse(spark, root)
    snapshots = warehouse.read(NOW_PLAYING)
    join_keys = ["movie_id", "country_id"]
    predictions = holdover_probabilities(snapshots, warehouse.read(MOVIE), day)
    horizon_snapshots = snapshots.filter(
        F.col("now_playing_date") == day + timedelta(days=HORIZON_DAYS)
    )
    actuals = horizon_snapshots.select(*join_keys, F.lit(True).alias("still_listed"))
    joined = predictions.join(actuals, join_keys, "left").fillna(False, "still_listed")
    return joined.select(*join_keys, "still_listed", "probability")
