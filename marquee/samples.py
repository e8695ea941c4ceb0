"""Example calls to the parameterized reports and previews, using sample arguments for June 2019.

Each takes only the session and the warehouse root. Nothing else in the library uses them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marquee.models import genre, holdover
from marquee.models import popularity as popularity_models
from marquee.plans import daily, drill, listings, lookups, setup, verified, worklists
from marquee.reports import genres, people, playing, popularity

COUNTRY = "GB"
DAY = date(2019, 6, 6)

# Three consecutive run dates spanning a month boundary.
FIRST_RUN_DATE = date(2019, 6, 29)
RUN_DATE = date(2019, 6, 30)
MONTH_START = date(2019, 7, 1)


def movies_playing(spark: SparkSession, root: str) -> DataFrame:
    return playing.movies_playing(spark, root, COUNTRY, DAY)


def movies_by_director(spark: SparkSession, root: str) -> DataFrame:
    return people.movies_by_director(spark, root, "%Velmoro")


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_counts(spark, root, COUNTRY, DAY)


def genre_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return genres.genre_daily_counts(spark, root, "Science Fiction")


def movie_popularity(spark: SparkSession, root: str) -> DataFrame:
    return popularity.movie_popularity(spark, root, "Ombrelith", DAY)


def title_prefix_popularity(spark: SparkSession, root: str) -> DataFrame:
    return popularity.title_prefix_popularity(spark, root, "Vantigors%", COUNTRY, DAY)


def schedule_review_refresh(spark: SparkSession, root: str) -> DataFrame:
    return worklists.schedule_review_refresh(spark, root, RUN_DATE)


def predict_holdover(spark: SparkSession, root: str) -> DataFrame:
    return holdover.predict_holdover(spark, root, DAY)


def forecast_popularity(spark: SparkSession, root: str) -> DataFrame:
    return popularity_models.forecast_popularity(spark, root, DAY)


def predict_movie_genre(spark: SparkSession, root: str) -> DataFrame:
    return genre.predict_movie_genre(spark, root, DAY.replace(day=1))


def preview_initialize(spark: SparkSession, root: str) -> DataFrame:
    return setup.preview_initialize(spark, root, FIRST_RUN_DATE)


def preview_track_new_countries(spark: SparkSession, root: str) -> DataFrame:
    return lookups.preview_track_new_countries(spark, root, MONTH_START)


def preview_merge_movie_genres(spark: SparkSession, root: str) -> DataFrame:
    return listings.preview_merge_movie_genres(spark, root, FIRST_RUN_DATE)


def preview_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return daily.preview_daily_load(spark, root, RUN_DATE)


def preview_catch_up(spark: SparkSession, root: str) -> DataFrame:
    return daily.preview_catch_up(spark, root, FIRST_RUN_DATE)


def preview_month_start(spark: SparkSession, root: str) -> DataFrame:
    return daily.preview_month_start(spark, root, MONTH_START)


def preview_arriving_files(spark: SparkSession, root: str) -> DataFrame:
    return verified.preview_arriving_files(spark, root, FIRST_RUN_DATE)


def restart_drill(spark: SparkSession, root: str) -> DataFrame:
    return drill.restart_drill(spark, root, FIRST_RUN_DATE)
