"""Registry of the functions exposed as CLI commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.audits import landed, staged, stored
from marquee.bookkeeping import BOOKKEEPING_TABLES
from marquee.models import genre as genre_model
from marquee.models import holdover, recommendations
from marquee.models import popularity as popularity_models
from marquee.network import centrality, groups, similarity
from marquee.plans import (
    bulk,
    compaction,
    daily,
    drill,
    exports,
    listings,
    lookups,
    monthly,
    movies,
    quarantine,
    repairs,
    setup,
    staging,
    verified,
    worklists,
)
from marquee.plans import reviews as review_loads
from marquee.reports import (
    estimates,
    genres,
    incoming,
    people,
    playing,
    popularity,
    production,
    reviews,
)
from marquee.schema import WAREHOUSE_TABLES
from marquee.sources.warehouse import Warehouse
from marquee.streaming import fetcher as fetcher_streams
from marquee.streaming import loads as load_streams
from marquee.streaming import monthly as monthly_stream


def sql(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run a Spark SQL query with all tables, including quarantine tables, registered as views."""
    Warehouse(spark, root).register_views(WAREHOUSE_TABLES + BOOKKEEPING_TABLES)
    return spark.sql(statement)


COMMANDS = (
    # Setup
    setup.initialize,
    setup.import_tables,
    lookups.track_country,
    lookups.track_new_countries,
    lookups.set_language,
    lookups.reload_genre_lookup,
    # Scheduled runs
    daily.run_daily,
    daily.catch_up,
    drill.restart_drill,
    monthly.store_monthly_counts,
    monthly.rebuild_monthly_counts,
    worklists.build_fetch_worklist,
    worklists.build_retry_worklist,
    worklists.schedule_review_refresh,
    # Individual loads and repairs
    listings.load_listings,
    listings.backfill_late_listings,
    listings.merge_movie_genres,
    movies.load_production_companies,
    movies.load_cast,
    movies.load_crew,
    movies.load_missing_movies,
    review_loads.refresh_reviews,
    repairs.repair_missing_credits,
    repairs.repair_none_text,
    compaction.compact,
    # File loads and exports
    staging.stage_files,
    staging.stage_file_lines,
    bulk.verify_staged_files,
    verified.load_verified_files,
    verified.file_outcomes,
    bulk.load_listing_files,
    bulk.load_genre_files,
    bulk.load_movie_files,
    bulk.load_company_files,
    bulk.load_cast_files,
    bulk.load_crew_files,
    bulk.load_review_files,
    exports.export_movie_file,
    exports.export_review_file,
    exports.export_movie_documents,
    # Streaming jobs
    load_streams.stream_listings,
    load_streams.stream_reviews,
    fetcher_streams.stream_new_movie_requests,
    fetcher_streams.stream_ready_movies,
    fetcher_streams.stream_fetch_health,
    monthly_stream.stream_monthly_counts,
    # Data-quality checks
    quarantine.quarantine_bad_responses,
    quarantine.quarantine_unfit_entries,
    landed.response_field_drift,
    landed.find_incomplete_lists,
    landed.review_change_log,
    landed.stale_movie_details,
    staged.check_primary_keys,
    staged.check_required_values,
    staged.check_text_widths,
    staged.check_value_types,
    stored.constraint_audit,
    stored.orphan_audit,
    stored.missing_movies,
    stored.snapshot_gaps,
    stored.duplicate_movies,
    # Reports
    sql,
    incoming.incoming_genre_names,
    incoming.incoming_listings,
    incoming.incoming_snapshots,
    incoming.incoming_genres,
    incoming.incoming_movies,
    incoming.incoming_companies,
    incoming.incoming_cast,
    incoming.incoming_crew,
    incoming.incoming_reviews,
    playing.movies_playing,
    playing.theatrical_runs,
    playing.listing_turnover,
    playing.opening_lag_by_country,
    playing.country_listing_overlap,
    genres.genre_counts,
    genres.genre_daily_counts,
    genres.genre_counts_from_responses,
    genres.genre_month_rollup,
    genres.top_rated_by_genre,
    reviews.review_authors,
    reviews.top_review_authors,
    reviews.top_review_authors_overall,
    production.production_countries,
    production.coproduction_pairs,
    production.domestic_share,
    production.company_market_share,
    popularity.movie_popularity,
    popularity.title_prefix_popularity,
    popularity.daily_chart,
    popularity.popularity_trend,
    popularity.popularity_after_release,
    popularity.rating_history,
    people.movies_by_director,
    people.person_directory,
    people.director_scorecard,
    people.actor_director_pairs,
    people.credit_gender_mix,
    estimates.approx_rolling_movie_counts,
    estimates.approx_reviewer_reach,
    estimates.approx_popularity_quantiles,
    # Credit graph analytics and ML models
    similarity.similar_movies_by_people,
    groups.collaboration_components,
    groups.collaboration_communities,
    centrality.degrees_of_separation,
    centrality.person_influence,
    holdover.predict_holdover,
    popularity_models.forecast_popularity,
    popularity_models.cluster_popularity_curves,
    genre_model.predict_movie_genre,
    recommendations.recommend_movies_to_reviewers,
)
