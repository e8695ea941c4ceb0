"""Recommend movies to review authors.

Movies are clustered by shared reviewers. An author's candidates are the most reviewed movies in
the clusters they have reviewed in, plus the most reviewed movies overall. This avoids both an
author-movie cross join and pairwise movie comparisons, so cost scales with the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.network.contraction import cluster_movies
from marquee.operators.ranking import add_global_row_number, top_n_per_group
from marquee.operators.skew import prepare_for_skew_join
from marquee.schema import MOVIE, REVIEWS
from marquee.session import get_shuffle_partitions
from marquee.sources.scratch import Scratch, checkpointed
from marquee.sources.warehouse import Warehouse

# Smoothing term added to each cluster's review count, so tiny clusters do not get inflated scores.
_PRIOR_REVIEW_COUNT = 20

_POSITIONS_PER_TASK = 100_000


def _rank_movies_by_cluster(interactions: DataFrame) -> DataFrame:
    """Return each movie's rank (`position`) and review `share`, within its cluster and globally.

    The cluster key `circle` is a struct so that the global cluster, whose id is null, still
    matches in equi-joins.
    """
    with Scratch(interactions.sparkSession) as scratch:
        cluster_keys = F.array(
            F.struct("circle"), F.struct(F.lit(None).alias("circle"))
        )
        movies = cluster_movies(interactions, "author", scratch)
        memberships = movies.withColumn("circle", F.explode(cluster_keys))
        numbered = add_global_row_number(
            memberships, ["circle", F.desc("people"), "movie_id"], "number"
        )
    cluster_stats = numbered.groupBy("circle").agg(
        F.min("number").alias("first"), F.sum("people").alias("reviews")
    )
    return numbered.join(prepare_for_skew_join(cluster_stats), "circle").select(
        "circle",
        "movie_id",
        (F.col("number") - F.col("first") + 1).alias("position"),
        (F.col("people") / (F.col("reviews") + _PRIOR_REVIEW_COUNT)).alias("share"),
    )


def _explode_positions(df: DataFrame, max_position: Column) -> DataFrame:
    """Repeat each row for `position` 1 to `max_position`, splitting long ranges across tasks."""
    start = F.col("start")
    starts = F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_TASK))
    ranges = df.withColumn("start", F.explode(starts))
    positions = F.sequence(
        start, F.least(start + _POSITIONS_PER_TASK - 1, max_position)
    )
    repartitioned = ranges.repartition(
        get_shuffle_partitions(df.sparkSession), *ranges.columns
    )
    return repartitioned.withColumn("position", F.explode(positions)).drop(start)


def recommend(interactions: DataFrame, authors: DataFrame, places: int) -> DataFrame:
    """Return the top `places` movies that each of the given authors has not reviewed.

    A movie's score is its share of a cluster's reviews times the author's review count in that
    cluster, taking the maximum over its own cluster and the global one. For an author with n
    reviews in a cluster, the best unseen movies are within its top n + `places` positions, so
    pruning the other candidates does not change the result.

    Args:
        interactions: Distinct (`author`, `movie_id`) pairs, one per movie an author has reviewed.
    """
    rankings = checkpointed(_rank_movies_by_cluster(interactions))
    reviewed = interactions.join(authors, "author", "left_semi")
    affinities = reviewed.join(rankings, "movie_id").groupBy("author", "circle").count()
    candidates = _explode_positions(affinities, F.col("count") + places).join(
        rankings, ["circle", "position"]
    )
    score = F.max(F.col("count") * F.col("share")).alias("score")
    scored = candidates.groupBy("author", "movie_id").agg(score)
    unseen = scored.join(reviewed, ["author", "movie_id"], "left_anti")
    top_movies = top_n_per_group(
        unseen, ["author"], [F.desc("score"), "movie_id"], places
    )
    return top_movies.select("author", "place", "movie_id")


def recommend_movies_to_reviewers(
    spark: SparkSession, root: str, places: int = 10
) -> DataFrame:
    """Recommend movies to each author who has reviewed at least three stored movies.

    The movie with the author's highest review id is held out from the model and returned as
    `hidden_movie_id`, so the result can be used to measure the leave-one-out hit rate.
    """
    warehouse = Warehouse(spark, root)
    authored_reviews = warehouse.read(REVIEWS).filter(F.col("author").isNotNull())
    valid_reviews = authored_reviews.join(
        warehouse.read(MOVIE), "movie_id", "left_semi"
    )
    interactions = valid_reviews.groupBy("author", "movie_id").agg(
        F.max("review_id").alias("review_id")
    )

    last_movie = F.max(F.struct("review_id", "movie_id"))["movie_id"].alias("movie_id")
    authors = interactions.groupBy("author").agg(
        last_movie, F.count("*").alias("movies")
    )
    holdout = checkpointed(authors.filter(F.col("movies") >= 3).drop("movies"))
    training_df = checkpointed(
        interactions.drop("review_id").join(holdout, holdout.columns, "left_anti")
    )

    recommendations = recommend(training_df, holdout, places)
    return recommendations.join(
        holdout.withColumnRenamed("movie_id", "hidden_movie_id"), "author"
    )
