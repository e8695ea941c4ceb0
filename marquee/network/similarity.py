"""Find movies with largely the same cast and crew, such as sequels, by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.credits import get_credit_links
from marquee.operators.skew import prepare_for_skew_join, salted_join
from marquee.schema import CREW, MOVIE, MOVIE_CAST
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse

# Filter tolerance, so that floating-point rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-9


def _rank_by_rarity(links: DataFrame) -> DataFrame:
    """Add each link's movie `size` and suffix length (`rest`) for prefix filtering.

    `rest` counts the movie's people who are at least as frequent as the link's person. People
    with only one movie cannot be shared between movies, so their links are dropped.
    """
    frequencies = links.groupBy("person_id").agg(F.count("*").alias("frequency"))
    with_frequency = checkpointed(
        links.join(prepare_for_skew_join(frequencies), "person_id")
    )
    # Each window partition has one row per distinct frequency, not one per person.
    movie_window = Window.partitionBy("movie_id")
    frequency_buckets = (
        with_frequency.groupBy("movie_id", "frequency")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(movie_window),
                "rest": F.sum("count").over(movie_window.orderBy(F.desc("frequency"))),
            }
        )
    )
    ranked = with_frequency.filter(F.col("frequency") > 1).join(
        frequency_buckets, ["movie_id", "frequency"]
    )
    return ranked.select("person_id", "movie_id", "size", "rest")


def find_similar_movies(
    links: DataFrame, threshold: float, least_people: int
) -> DataFrame:
    """Return all movie pairs whose sets of people have a Jaccard similarity of at least `threshold`.

    Uses prefix filtering, so the result is exact. With people ordered rarest first, the overlap is
    bounded by each movie's suffix from the first shared person, so a similar pair must share a
    person in both prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection",
    2008). Only prefixes generate candidate pairs, so very frequent people generate almost none.
    """
    ranked = checkpointed(_rank_by_rarity(links).filter(F.col("size") >= least_people))
    # Minimum overlap of a similar pair, as a fraction of the sum of its sizes.
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON

    def select_prefix(side: str, min_suffix_ratio: float) -> DataFrame:
        prefix = ranked.filter(F.col("rest") >= min_suffix_ratio * F.col("size"))
        movie = F.struct("size", "movie_id").alias(side)
        return prefix.select("person_id", movie, F.col("rest").alias(f"{side}_rest"))

    small, large = F.col("small"), F.col("large")
    total_size = small["size"] + large["size"]
    prefixes = select_prefix("large", threshold - _EPSILON), select_prefix(
        "small", 2 * min_overlap_ratio
    )
    prefix_matches = salted_join(*prefixes, ["person_id"])
    is_candidate = (small < large) & (
        F.least("small_rest", "large_rest") >= min_overlap_ratio * total_size
    )
    candidates = prefix_matches.filter(is_candidate).select(small, large).distinct()

    people = ranked.select("movie_id", "person_id")
    small_movie_people = candidates.withColumn("movie_id", small.movie_id).join(
        people, "movie_id"
    )
    shared_people = small_movie_people.withColumn("movie_id", large.movie_id).join(
        people, people.columns, "semi"
    )
    overlap = F.col("count")
    scored = (
        shared_people.groupBy(small, large)
        .count()
        .select(
            F.least(small.movie_id, large.movie_id).alias("movie_a"),
            F.greatest(small.movie_id, large.movie_id).alias("movie_b"),
            overlap.alias("shared_people"),
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )
    return scored.filter(F.col("similarity") >= threshold)


def similar_movies_by_people(
    spark: SparkSession, root: str, threshold: float = 0.5, least_people: int = 5
) -> DataFrame:
    """Return the pairs of stored movies that have largely the same cast and crew."""
    warehouse = Warehouse(spark, root)
    links = get_credit_links(warehouse.read(MOVIE_CAST), warehouse.read(CREW))
    valid_links = links.join(warehouse.read(MOVIE), "movie_id", "left_semi")
    return find_similar_movies(valid_links, threshold, least_people)
