"""Genre prediction from movie overviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import max_by_key
from marquee.schema import GENRE, MOVIE
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Critical value of the G statistic at the 1% significance level.
_CHI_SQUARED_THRESHOLD = 6.63


def _explode_words(movies: DataFrame) -> DataFrame:
    """Return one row per distinct `word` in each overview."""
    words = F.regexp_extract_all(F.lower("overview"), F.lit(_WORD_PATTERN), 0)
    return movies.withColumn("word", F.explode(F.array_distinct(words)))


def extract_genre_keywords(examples: DataFrame) -> DataFrame:
    """Return the words that are significantly overrepresented in each genre's overviews.

    `weight` is the smoothed log ratio of the observed count to the expected count.
    """
    count = F.col("count")
    word_counts = checkpointed(
        _explode_words(examples).groupBy("word", "genre_id").count()
    )
    word_totals = word_counts.groupBy("word").agg(F.sum(count).alias("of_word"))
    genre_totals = word_counts.groupBy("genre_id").agg(F.sum(count).alias("of_genre"))
    expected = (
        F.col("of_word") / word_counts.select(F.sum(count)).scalar() * F.col("of_genre")
    )
    g_statistic = 2 * (count * F.log(count / expected) - (count - expected))

    with_totals = word_counts.join(word_totals, "word").join(genre_totals, "genre_id")
    keywords = with_totals.filter(
        (count > expected) & (g_statistic > _CHI_SQUARED_THRESHOLD)
    )
    return keywords.select(
        "word", "genre_id", F.log((count + 1) / (expected + 1)).alias("weight")
    )


def predict_genres(examples: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `predicted_genre_id` to movies, using naive Bayes on the keywords in their `overview`.

    Other words are ignored because their noise would outweigh the few informative ones. A movie
    without keywords gets the most frequent genre. With no examples, all predictions are null.

    Args:
        examples: Training data with an `overview` and a `genre_id` for each movie-genre pair.
    """
    genre_counts = examples.groupBy("genre_id").agg(F.count("*").alias("size"))
    top_genre = genre_counts.orderBy(F.desc("size"), "genre_id").first()
    if top_genre is None:
        return movies.withColumn("predicted_genre_id", F.lit(None).cast("bigint"))

    keyword_matches = _explode_words(movies).join(
        extract_genre_keywords(examples), "word"
    )
    genre_scores = keyword_matches.groupBy("movie_id", "genre_id").agg(
        F.sum("weight").alias("weight")
    )
    log_odds_vs_top = F.col("weight") + F.log(F.col("size") / top_genre.size)
    candidates = genre_scores.join(genre_counts, "genre_id").filter(log_odds_vs_top > 0)
    best_genres = max_by_key(candidates, ["movie_id"], log_odds_vs_top, "genre_id")

    predicted = F.coalesce("genre_id", F.lit(top_genre.genre_id)).alias(
        "predicted_genre_id"
    )
    return movies.join(best_genres, "movie_id", "left").select(
        *movies.columns, predicted
    )


def predict_movie_genre(spark: SparkSession, root: str, new_since: date) -> DataFrame:
    """Predict a genre for new or unlabelled movies in the warehouse, training on the rest."""
    warehouse = Warehouse(spark, root)
    genres = warehouse.read(GENRE)
    is_old = F.coalesce(F.col("release_date") < new_since, F.lit(False))
    movies = warehouse.read(MOVIE).select(
        "movie_id", "overview", is_old.alias("is_old")
    )

    examples = movies.filter("is_old").join(genres, "movie_id")
    labelled = genres.select("movie_id", F.lit(True).alias("has_genres")).distinct()
    flagged_movies = movies.join(labelled, "movie_id", "left").fillna(
        False, "has_genres"
    )
    predictions = predict_genres(
        examples, flagged_movies.filter("NOT (is_old AND has_genres)")
    )
    return predictions.select("movie_id", "has_genres", "predicted_genre_id")
