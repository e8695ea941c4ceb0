"""Reports on cast and crew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.columns import union_all
from marquee.operators.credits import get_credit_links, filter_director_credits
from marquee.operators.skew import prepare_for_skew_join, salted_join
from marquee.reports.scope import filter_to_stored_movies
from marquee.schema import CREW, MOVIE, MOVIE_CAST, NOW_PLAYING, REVIEWS
from marquee.sources.scratch import checkpointed
from marquee.sources.warehouse import Warehouse


def movies_by_director(spark: SparkSession, root: str, name_like: str) -> DataFrame:
    """Return each directing credit whose name matches a LIKE pattern, with the movie's title."""
    warehouse = Warehouse(spark, root)
    credits = filter_director_credits(warehouse.read(CREW)).filter(
        F.col("name").like(name_like)
    )
    with_titles = credits.join(warehouse.read(MOVIE), "movie_id")
    return with_titles.select("title", "department", "job", "name")


def person_directory(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per person, with their most frequent name spelling and credit counts."""
    warehouse = Warehouse(spark, root)
    credits = union_all(
        warehouse.read(table).withColumn("is_cast", F.lit(table is MOVIE_CAST))
        for table in (MOVIE_CAST, CREW)
    ).filter(F.col("person_id").isNotNull())

    name_counts = credits.groupBy("person_id", "name").agg(
        F.count("*").alias("uses"), F.count_if("is_cast").alias("roles")
    )
    name_sort_key = F.when(F.col("name").isNotNull(), F.struct(-F.col("uses"), "name"))
    people = name_counts.groupBy("person_id").agg(
        F.min(name_sort_key)["name"].alias("name"),
        F.count("name").alias("spellings"),
        F.sum("roles").alias("cast_credits"),
        F.sum(F.col("uses") - F.col("roles")).alias("crew_credits"),
    )
    movie_counts = credits.groupBy("person_id").agg(
        F.count_distinct("movie_id").alias("movie_count")
    )
    return people.join(movie_counts, "person_id")


def director_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate stored movies, known budgets, snapshots, countries and reviews per director.

    Snapshots and reviews are pre-aggregated per movie before the joins to avoid double counting.
    The distinct country count starts from the count for the director's most widely shown movie,
    and only their other movies are expanded by country to find additional ones. This avoids a
    director-by-country fan-out on a heavily skewed movie.
    """
    warehouse = Warehouse(spark, root)
    movie_countries = checkpointed(
        warehouse.read(NOW_PLAYING).groupBy("movie_id", "country_id").count()
    )
    snapshot_stats = movie_countries.groupBy("movie_id").agg(
        F.sum("count").alias("snapshots"), F.count("*").alias("countries")
    )
    review_counts = (
        warehouse.read(REVIEWS).groupBy("movie_id").agg(F.count("*").alias("reviews"))
    )
    movies = (
        warehouse.read(MOVIE)
        .join(snapshot_stats, "movie_id", "left")
        .join(review_counts, "movie_id", "left")
    )

    director_links = get_credit_links(filter_director_credits(warehouse.read(CREW)))
    director_stats = (
        director_links.join(prepare_for_skew_join(movies), "movie_id")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.sum(F.when(F.col("budget") > 0, F.col("budget"))).alias("total_budget"),
            F.sum("snapshots").alias("snapshot_rows"),
            F.max("countries").alias("country_count"),
            F.sum("reviews").alias("review_rows"),
            F.max_by("movie_id", "countries").alias("widest_id"),
        )
    )
    director_stats = checkpointed(director_stats)

    stored_links = filter_to_stored_movies(director_links, warehouse)
    other_movies = (
        stored_links.join(director_stats, "person_id")
        .filter("movie_id != widest_id")
        .join(movie_countries, "movie_id")
    )
    other_countries = other_movies.selectExpr(
        "person_id", "widest_id AS movie_id", "country_id"
    ).distinct()
    extra_countries = other_countries.join(
        movie_countries, ["movie_id", "country_id"], "left_anti"
    )
    extra_country_counts = extra_countries.groupBy("person_id").count()

    count_columns = ["snapshot_rows", "country_count", "review_rows", "count"]
    scorecard = director_stats.join(extra_country_counts, "person_id", "left").fillna(
        0, count_columns
    )
    total_countries = F.col("country_count") + F.col("count")
    return scorecard.withColumn("country_count", total_countries).drop(
        "widest_id", "count"
    )


def actor_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Return the actor-director pairs that share at least two stored movies.

    Joining all actors to all directors would cause a row explosion on movies with very many
    credits. A pair that shares two movies must share one besides the director's largest by cast
    size, so candidate pairs are generated from the other movies only and the largest is added by
    a lookup. People with only one movie generate no pairs.
    """
    warehouse = Warehouse(spark, root)
    roles = get_credit_links(warehouse.read(MOVIE_CAST)).withColumnRenamed(
        "person_id", "actor_id"
    )
    multi_movie_actors = roles.groupBy("actor_id").count().filter(F.col("count") > 1)
    roles = checkpointed(
        roles.join(prepare_for_skew_join(multi_movie_actors), "actor_id", "left_semi")
    )

    director_links = get_credit_links(filter_director_credits(warehouse.read(CREW)))
    release_dates = warehouse.read(MOVIE).select("movie_id", "release_date")
    cast_sizes = prepare_for_skew_join(
        release_dates.join(roles.groupBy("movie_id").count(), "movie_id")
    )
    director_movies = director_links.withColumnRenamed("person_id", "director_id").join(
        cast_sizes, "movie_id"
    )
    largest_movies = director_movies.groupBy("director_id").agg(
        F.max(F.struct("count", "movie_id", "release_date")).alias("largest")
    )
    other_movies = director_movies.join(
        prepare_for_skew_join(largest_movies), "director_id"
    ).filter("movie_id != largest.movie_id")

    collaborations = salted_join(roles, checkpointed(other_movies), ["movie_id"])
    candidate_pairs = (
        collaborations.filter("actor_id != director_id")
        .groupBy(
            "actor_id",
            "director_id",
            F.col("largest.movie_id").alias("largest_id"),
            F.col("largest.release_date").alias("largest_release"),
        )
        .agg(
            F.count("*").alias("movies"),
            F.min("release_date").alias("first"),
            F.max("release_date").alias("last"),
        )
    )

    role_lookup = roles.select(
        "actor_id", F.col("movie_id").alias("largest_id"), F.lit(1).alias("more")
    )
    pairs = candidate_pairs.join(
        role_lookup, ["actor_id", "largest_id"], "left"
    ).fillna(0, "more")
    extra_release = F.when(F.col("more") == 1, F.col("largest_release"))
    return pairs.select(
        "actor_id",
        "director_id",
        (F.col("movies") + F.col("more")).alias("movie_count"),
        F.least("first", extra_release).alias("first_release"),
        F.greatest("last", extra_release).alias("last_release"),
    ).filter(F.col("movie_count") > 1)


def credit_gender_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count the credits of stored movies by release year and department, split by gender code.

    Cast credits are assigned to the Acting department. `gender_other` counts unknown and null
    codes.
    """
    warehouse = Warehouse(spark, root)
    cast = warehouse.read(MOVIE_CAST).withColumn("department", F.lit("Acting"))
    per_movie = (
        union_all([cast, warehouse.read(CREW)])
        .groupBy("movie_id", "department")
        .agg(
            F.count("*").alias("credits"),
            F.count_if(F.col("gender") == 1).alias("gender_1"),
            F.count_if(F.col("gender") == 2).alias("gender_2"),
        )
    )
    release_years = warehouse.read(MOVIE).select(
        "movie_id", F.year("release_date").alias("release_year")
    )
    totals = (F.sum(name).alias(name) for name in ("credits", "gender_1", "gender_2"))
    gender_counts = (
        per_movie.join(release_years, "movie_id")
        .groupBy("release_year", "department")
        .agg(*totals)
    )
    return gender_counts.withColumn(
        "gender_other", F.col("credits") - F.col("gender_1") - F.col("gender_2")
    )
