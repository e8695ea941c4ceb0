"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from marquee.models import holdover, popularity
from marquee.models.popularity import cluster_popularity_curves
from marquee.models.recommendations import recommend_movies_to_reviewers
from marquee.samples import (
    DAY,
    forecast_popularity,
    predict_holdover,
    predict_movie_genre,
)
from tests.support import collect_rows, write_tables

DECAY_RATES = (-0.15, -0.05, 0.04)


def generate_season_snapshots() -> list[tuple]:
    """Generate snapshots with three decay rates and weekend peaks. Popular movies run longer."""
    rng, rows = random.Random(5), []
    for movie_id in range(450):
        opening_date = DAY - timedelta(rng.randrange(60))
        base_level = rng.uniform(1, 4)
        for age in range(int(4 * base_level + 7 * (movie_id % 3) + rng.uniform(0, 6))):
            day = opening_date + timedelta(age)
            log_popularity = (
                base_level
                + DECAY_RATES[movie_id % 3] * age
                + 0.4 * (day.weekday() >= 4)
            )
            popularity = math.exp(log_popularity + rng.gauss(0, 0.03))
            rows.append((movie_id, 1, day, None, None, popularity))
            rows.append(
                (movie_id, 2, day, None, None, rng.choice([None, 0.0, popularity]))
            )
    return rows


@pytest.fixture(scope="module")
def season(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("season"), now_playing=generate_season_snapshots()
    )


@pytest.fixture(scope="module")
def season_so_far(tmp_path_factory) -> str:
    history = [row for row in generate_season_snapshots() if row[2] <= DAY]
    return write_tables(tmp_path_factory.mktemp("season_so_far"), now_playing=history)


def test_holdover_model_separates_classes_without_leakage(spark, season, season_so_far):
    *_, labels, probabilities = map(
        np.array, zip(*collect_rows(predict_holdover(spark, season)))
    )
    assert len(labels) > 200 and ((0 <= probabilities) & (probabilities <= 1)).all()
    auc = np.mean(probabilities[labels][:, None] > probabilities[~labels])
    assert auc > 0.9

    history_only_rows = collect_rows(predict_holdover(spark, season_so_far))
    assert [row[-1] for row in history_only_rows] == pytest.approx(
        probabilities.tolist(), abs=1e-6
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, season, season_so_far):
    baseline = {
        row[0]: row[-1] for row in generate_season_snapshots() if row[1:3] == (1, DAY)
    }
    rows = collect_rows(forecast_popularity(spark, season))
    forecast_dates = [DAY + timedelta(days) for days in range(1, 8)]
    assert [row[:2] for row in rows] == [
        (movie_id, day) for movie_id in baseline for day in forecast_dates
    ]

    observed_rows = [row for row in rows if row[2] is not None]
    error = sum(
        abs(math.log(forecast / actual)) for _, _, actual, forecast in observed_rows
    )
    assert error < 0.4 * sum(
        abs(math.log(baseline[movie_id] / actual))
        for movie_id, _, actual, _ in observed_rows
    )

    history_only_rows = collect_rows(forecast_popularity(spark, season_so_far))
    assert [row[-1] for row in history_only_rows] == pytest.approx(
        [row[-1] for row in rows]
    )


def test_clusters_recover_decay_rates_in_order(spark, season):
    rows = collect_rows(cluster_popularity_curves(spark, season), "movie_id", "cluster")
    assert len(rows) > 100 and all(
        cluster == movie_id % 3 for movie_id, cluster in rows
    )


def test_genre_classifier_learns_discriminative_keywords(spark, tables):
    rng = random.Random(2)
    keywords_by_genre = {
        -1: ["ghost", "attic"],
        7: ["vault", "héist"],
        2**60 + 1: ["影夢", "orbit"],
    }
    true_genres = {
        movie_id: rng.choice([7, *keywords_by_genre]) for movie_id in range(300)
    }

    def make_movie(movie_id: int) -> dict:
        words = [
            *rng.choices(["a", "the", "of", "night"], k=30),
            *keywords_by_genre[true_genres[movie_id]],
        ]
        release_date = (
            date(2019, 5, 31)
            if movie_id < 200
            else rng.choice([None, date(2019, 6, 1)])
        )
        overview = ", ".join(words).upper()
        return {
            "movie_id": movie_id,
            "overview": overview,
            "release_date": release_date,
        }

    movies = [*map(make_movie, true_genres), (300,), (301, None, "")]
    data_dir = tables(movie=movies, genre=list(true_genres.items())[1:])
    assert collect_rows(predict_movie_genre(spark, data_dir)) == [
        (0, False, true_genres[0]),
        *((movie_id, True, true_genres[movie_id]) for movie_id in range(200, 300)),
        (300, False, 7),
        (301, False, 7),
    ]


def test_recommendations_beat_most_reviewed_baseline(spark, tables):
    rng = random.Random(4)
    reviewed = {
        f"a{n}": [30 * (n % 8) + offset for offset in rng.sample(range(14), 5)]
        for n in range(240)
    }
    reviewed |= {
        "everything": [m for m in range(240) if m % 30 < 14][3:],
        "new": [0, 30],
    }
    data_dir = tables(
        movie=[(movie_id,) for movie_id in range(240)],
        reviews=[
            (m, f"{n:03}{a}", a)
            for a, movie_ids in reviewed.items()
            for n, m in enumerate(movie_ids)
        ]
        + [(0, "unsigned"), (999, "not stored", "new")],
    )
    recommended = defaultdict(list)
    for author, rank, movie_id, held_out_id in collect_rows(
        recommend_movies_to_reviewers(spark, data_dir)
    ):
        recommended[author].append(movie_id)
        assert rank == len(set(recommended[author]))
        assert (
            held_out_id == reviewed[author][-1]
            and movie_id not in reviewed[author][:-1]
        )

    assert sorted(recommended.pop("everything")) == [
        0,
        1,
        2,
        reviewed["everything"][-1],
    ]
    assert len(recommended) == 240 and {
        len(movie_ids) for movie_ids in recommended.values()
    } == {10}
    review_counts = Counter(
        movie_id for movie_ids in reviewed.values() for movie_id in movie_ids[:-1]
    )
    most_reviewed = [movie_id for movie_id, _ in review_counts.most_common()]
    baseline = {
        a: [movie_id for movie_id in most_reviewed if movie_id not in reviewed[a][:-1]][
            :10
        ]
        for a in recommended
    }
    hits = sum(reviewed[author][-1] in recommended[author] for author in recommended)
    assert hits > 3 * sum(
        reviewed[author][-1] in baseline[author] for author in recommended
    )


def test_models_handle_minimal_training_data(spark, tables):
    snapshots = [
        (1, 1, DAY + timedelta(7 * week), None, None, 4.0 / (week + 1))
        for week in range(3)
    ]
    data_dir = tables(now_playing=snapshots, movie=[(1,)])
    assert collect_rows(predict_holdover(spark, data_dir)) == [(1, 1, True, 0.5)]
    next_week_holdover_df = holdover.predict_holdover(
        spark, data_dir, DAY + timedelta(7)
    )
    assert collect_rows(next_week_holdover_df) == [(1, 1, True, 1.0)]
    assert [
        row[-1] for row in collect_rows(forecast_popularity(spark, data_dir))
    ] == pytest.approx([4] * 7)
    next_week_forecast_df = popularity.forecast_popularity(
        spark, data_dir, DAY + timedelta(7)
    )
    assert next_week_forecast_df.filter("forecast > 0").count() == 7
    assert collect_rows(cluster_popularity_curves(spark, data_dir)) == [
        (1, 0.5, pytest.approx(1 / 3), 0)
    ]
    assert collect_rows(predict_movie_genre(spark, data_dir)) == [(1, False, None)]
    assert recommend_movies_to_reviewers(spark, data_dir).count() == 0
