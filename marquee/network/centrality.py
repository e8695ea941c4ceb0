"""Centrality measures for people in the credit network.

Both measures traverse the bipartite person-movie graph, so the cost of an iteration scales with
the number of credits rather than the number of pairs of people who share a movie.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.columns import union_all
from marquee.operators.credits import get_credit_links
from marquee.operators.skew import repeated_join, prepare_for_skew_join
from marquee.schema import CREW, MOVIE_CAST
from marquee.sources.scratch import Scratch, checkpointed
from marquee.sources.warehouse import Warehouse

# Sample size for the per-iteration convergence check. The full check runs once the sample passes.
_WATCHED_PEOPLE = 100


def compute_shortest_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each person's distance in movies from the nearest source, or null if unreachable.

    Runs a breadth-first search. Links of visited people are dropped, so each step joins fewer rows.
    """
    with Scratch(links.sparkSession) as scratch:
        distances_path, frontier = scratch.new_folder(), sources.select("person_id")
        reader = links.sparkSession.read.schema("person_id bigint, distance int")
        for distance in count():
            frontier.write.parquet(f"{distances_path}/distance={distance}")
            frontier = reader.option("basePath", distances_path).parquet(
                f"{distances_path}/distance={distance}"
            )
            if frontier.isEmpty():
                break
            joined = scratch.save(links.join(frontier, "person_id", "left"))
            links = joined.filter("distance IS NULL").drop("distance")
            movies = joined.filter("distance IS NOT NULL").select("movie_id").distinct()
            credits = links.join(prepare_for_skew_join(movies), "movie_id", "left_semi")
            frontier = credits.select("person_id").distinct()
        unreachable = links.select("person_id").distinct()
        return checkpointed(union_all([reader.parquet(distances_path), unreachable]))


def _chebyshev_coefficients(damping: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's weights for the previous update (momentum) and the residual (step).

    The person-movie-person random walk has eigenvalues in [0, 1]. Chebyshev iteration for that
    range (Saad, "Iterative Methods for Sparse Linear Systems", 12.3) needs a fifth as many
    iterations as power iteration.
    """
    centre, radius = 1 - damping / 2, damping / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * previous_ratio, 2 * ratio / radius


def _iterate_movie_shares(
    links: DataFrame, initial_share: float, damping: float, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield each movie's per-person contribution (`share`) and its recomputed value (`due`).

    Scores can be derived from the shares, so only movie state is saved between iterations. People
    with a single movie return their whole score to it, so they are counted instead of joined.
    """
    reset_prob = 1 - damping
    share = F.col("share")
    movie_count = F.col("movie_count")
    movies = links.groupBy("movie_id").agg(
        F.count("*").alias("people"),
        F.count_if(movie_count == 1).alias("own_people"),
        F.lit(initial_share).alias("share"),
        F.lit(0.0).alias("change"),
    )
    leaf_contribution = F.col("own_people") * (reset_prob + damping * share)
    recomputed_share = (F.coalesce("given", F.lit(0.0)) + leaf_contribution) / F.col(
        "people"
    )
    multi_movie_links = links.filter(movie_count > 1)
    with (
        repeated_join(
            multi_movie_links.drop("movie_count"), "movie_id"
        ) as join_on_movie,
        repeated_join(multi_movie_links, "person_id") as join_on_person,
    ):
        for momentum, step in _chebyshev_coefficients(damping):
            shares_by_person = join_on_movie(
                movies.select("movie_id", "share")
            ).groupBy("person_id")
            scores = shares_by_person.agg(
                (reset_prob + damping * F.sum(share)).alias("score")
            )
            scores_by_movie = join_on_person(scores).groupBy("movie_id")
            contributions = scores_by_movie.agg(
                F.sum(F.col("score") / movie_count).alias("given")
            )
            movies = movies.join(contributions.hint("merge"), "movie_id", "left")
            movies = scratch.save(
                movies.withColumn("due", recomputed_share).drop("given")
            )
            yield movies

            delta = momentum * F.col("change") + step * (F.col("due") - share)
            movies = movies.withColumns({"share": share + delta, "change": delta}).drop(
                "due"
            )


def compute_pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank on the person-movie graph, scaled so that scores average 1.

    Each person's score is split evenly among their movies, and each movie's total among its
    people. A score is `1 - damping` plus `damping` times the person's incoming contributions.

    Every score has a relative error of at most `tolerance`. This is guaranteed once no residual
    exceeds `tolerance * (1 - damping)`.
    """
    reset_prob = 1 - damping
    is_unconverged = F.col("miss") > tolerance * reset_prob

    def compute_scores(credits: DataFrame, movies: DataFrame) -> DataFrame:
        shares_by_person = credits.join(movies, "movie_id").groupBy(
            "person_id", "movie_count"
        )
        residual = F.abs(damping * F.sum(F.col("due") - F.col("share")))
        return shares_by_person.agg(
            (reset_prob + damping * F.sum("due")).alias("score"), residual.alias("miss")
        )

    with Scratch(links.sparkSession) as scratch:
        links = scratch.save(links.select("movie_id", "person_id"))
        degrees = scratch.save(
            links.groupBy("person_id").agg(F.count("*").alias("movie_count"))
        )
        links = scratch.save(links.join(degrees, "person_id"))

        def get_top_people_links(df: DataFrame, sort_col: str) -> DataFrame:
            top_people = df.orderBy(F.desc(sort_col), "person_id").limit(
                _WATCHED_PEOPLE
            )
            return scratch.save(links.join(top_people, "person_id", "left_semi"))

        # Residuals accumulate over a person's movies, so high-degree people tend to converge last.
        sample_links = get_top_people_links(degrees, "movie_count")
        # Scores are roughly proportional to degree, which gives a good initial estimate.
        (initial_share,) = degrees.agg(
            F.coalesce(1 / F.avg("movie_count"), F.lit(1.0))
        ).first()
        with closing(
            _iterate_movie_shares(links, initial_share, damping, scratch)
        ) as iterations:
            for movies in iterations:
                if (
                    compute_scores(sample_links, movies)
                    .filter(is_unconverged)
                    .isEmpty()
                ):
                    scores = scratch.save(compute_scores(links, movies))
                    if scores.filter(is_unconverged).isEmpty():
                        break
                    sample_links = get_top_people_links(scores, "miss")
        return checkpointed(scores.drop("miss"))


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    """Return each actor's distance, in shared movies, from the actor with the most movies."""
    links = checkpointed(get_credit_links(Warehouse(spark, root).read(MOVIE_CAST)))
    top_actor = (
        links.groupBy("person_id")
        .count()
        .orderBy(F.desc("count"), "person_id")
        .limit(1)
    )
    return compute_shortest_distances(links, top_actor)


def person_influence(spark: SparkSession, root: str) -> DataFrame:
    """Score all cast and crew members by PageRank centrality."""
    warehouse = Warehouse(spark, root)
    return compute_pagerank(
        get_credit_links(warehouse.read(MOVIE_CAST), warehouse.read(CREW))
    )
