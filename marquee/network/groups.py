"""Connected components and community detection for people in the credit network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.network.contraction import (
    contract_components,
    cluster_movies,
    build_movie_graph,
    relabel_nodes,
)
from marquee.operators.credits import get_credit_links
from marquee.operators.skew import prepare_for_skew_join
from marquee.schema import CREW, MOVIE_CAST
from marquee.sources.scratch import Scratch, checkpointed
from marquee.sources.warehouse import Warehouse


def _label_by_min_person_id(
    people: DataFrame, group_col: str, prefix: str
) -> DataFrame:
    """Replace `group_col` with `<prefix>_id`, the group's lowest person id, and `<prefix>_size`."""
    group_stats = people.groupBy(group_col).agg(
        F.min("person_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return people.join(prepare_for_skew_join(group_stats), group_col).drop(group_col)


def find_person_components(links: DataFrame) -> DataFrame:
    """Return each linked person's connected component, with no limit on path length."""
    with Scratch(links.sparkSession) as scratch:
        links = scratch.save(links)
        anchors = links.groupBy("person_id").agg(F.min("movie_id").alias("home"))
        merge_maps = contract_components(
            build_movie_graph(links, anchors, "person_id"), scratch
        )
        people = checkpointed(relabel_nodes(anchors, "home", *merge_maps))
    return _label_by_min_person_id(people, "home", "component")


def find_person_communities(links: DataFrame) -> DataFrame:
    """Assign each linked person to the movie cluster that contains most of their movies.

    `inside_share` is the fraction of the person's movies in that cluster.
    """
    with Scratch(links.sparkSession) as scratch:
        links = scratch.save(links)
        clusters = cluster_movies(links, "person_id", scratch)
        cluster_counts = (
            links.join(clusters, "movie_id")
            .groupBy("person_id", "circle")
            .agg(F.count("*").alias("movies"), F.min("people").alias("smallest"))
        )
        top_cluster = F.max(F.struct("movies", -F.col("smallest"), "circle"))["circle"]
        people = checkpointed(
            cluster_counts.groupBy("person_id").agg(
                top_cluster.alias("circle"),
                (F.max("movies") / F.sum("movies")).alias("inside_share"),
            )
        )
    communities = _label_by_min_person_id(people, "circle", "community")
    return communities.select(
        "person_id", "community_id", "community_size", "inside_share"
    )


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Group the cast and crew members who are connected by any chain of shared movies."""
    warehouse = Warehouse(spark, root)
    return find_person_components(
        get_credit_links(warehouse.read(MOVIE_CAST), warehouse.read(CREW))
    )


def collaboration_communities(spark: SparkSession, root: str) -> DataFrame:
    """Group cast and crew members into communities of people who mostly work with each other."""
    warehouse = Warehouse(spark, root)
    return find_person_communities(
        get_credit_links(warehouse.read(MOVIE_CAST), warehouse.read(CREW))
    )
