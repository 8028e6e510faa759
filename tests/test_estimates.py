"""Validate approximate and model results against brute force or holdout data on the largest sample archive."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from playshelf.catalog import estimates
from playshelf.catalog import queries as catalog
from playshelf.catalog.matrix import build_master_table
from playshelf.catalog.similar import find_similar_by_tags
from playshelf.catalog.tags import collect_tag_lists
from playshelf.functions.text import is_held_out
from playshelf.players import queries as players
from playshelf.players.lookalikes import find_lookalike_users
from playshelf.recommend import queries as recommend
from playshelf.views import Views
from tests.support import (
    assert_rows_equal,
    expected_rows,
    make_df,
    group_pairs,
    group_ranked_records,
    collect_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def tags(large_archive) -> dict:
    return dict(group_pairs(expected_rows(large_archive, "app_tags")))


@pytest.fixture(scope="module")
def plays(large_archive) -> list[tuple]:
    """Return the reference plays as (user_id, appid, minutes, players) tuples."""
    return expected_rows(large_archive, "read_plays")


@pytest.fixture(scope="module")
def readings(large_archive) -> list[tuple]:
    rows = collect_tuples(pq.read_table(f"{large_archive}/playtime_readings.parquet"))
    return [
        (user, app, minutes or 0, read_at)
        for user, app, minutes, read_at in rows
        if app is not None
    ]


@pytest.fixture(scope="module")
def fortnight(readings) -> tuple:
    """Return a two-week holdout split: the cutoff, each user's owned and played apps as of then, and new plays since."""
    cutoff = max(read_at for *_, read_at in readings) - timedelta(days=14)
    owned = group_pairs(row for row in readings if row[3] <= cutoff)
    played = group_pairs(row for row in readings if row[3] <= cutoff and row[2] > 0)
    new_plays = group_pairs(
        row
        for row in readings
        if row[2] > 0 and row[0] in played and row[1] not in owned[row[0]]
    )
    return cutoff, owned, dict(played), dict(new_plays)


def count_most_played_hits(holdout_split) -> dict:
    _, owned, played, new_plays = holdout_split
    player_counts = Counter(app for library in played.values() for app in library)
    ranked_apps = sorted(player_counts, key=lambda app: (-player_counts[app], app))
    recommendations = {
        user: [
            app
            for app in ranked_apps[: 10 + len(owned[user])]
            if app not in owned[user]
        ][:10]
        for user in new_plays
    }
    return {
        user: len(new_plays[user].intersection(recommendations[user]))
        for user in new_plays
    }


def test_user_index_is_dense_and_stable(spark, large_archive):
    rows = collect_tuples(players.user_index(spark, large_archive))
    line_counts = Counter(
        user for _, _, user, _ in expected_rows(large_archive, "valid_inventories")
    )
    rated = group_pairs(expected_rows(large_archive, "inventory_ratings"))
    assert sorted(index for _, index, _, _ in rows) == list(range(len(line_counts)))
    assert {(user, count, has_ratings) for user, _, count, has_ratings in rows} == {
        (u, n, u in rated) for u, n in line_counts.items()
    }


def test_approx_tag_reach_is_within_tolerance(spark, large_archive, readings, tags):
    weekly_plays = {
        (user, app, (at - timedelta(at.weekday())).date())
        for user, app, minutes, at in readings
        if minutes > 0
    }
    expected = group_pairs(
        ((tag, period), user)
        for user, app, week in weekly_plays
        for tag in tags.get(app, ())
        for period in (str(week), "all")
    )
    rows = collect_tuples(players.approx_tag_reach(spark, large_archive))
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for tag, period, estimate in rows:
        assert estimate == pytest.approx(len(expected[tag, period]), rel=0.04, abs=1)


def test_approx_playtime_quantiles_are_within_tolerance(spark, large_archive, plays):
    minutes_by_app = defaultdict(list)
    for _, app, value, _ in plays:
        minutes_by_app[app].append(value)
    rows = collect_tuples(players.approx_playtime_quantiles(spark, large_archive))
    assert {app: count for app, count, *_ in rows} == {
        app: len(values) for app, values in minutes_by_app.items()
    }
    for app, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in sorted(minutes_by_app[app])[max(min_rank - 1, 0) : max_rank]


def brute_force_lookalikes(libraries: dict) -> list[tuple]:
    eligible = sorted(
        (user, apps) for user, apps in libraries.items() if len(apps) >= 10
    )
    candidate_pairs = (
        pair
        for pair in combinations(eligible, 2)
        if 0.8 <= len(pair[0][1]) / len(pair[1][1]) <= 1.25
    )
    overlaps = (
        (a, b, len(apps_a & apps_b), len(apps_a) + len(apps_b))
        for (a, apps_a), (b, apps_b) in candidate_pairs
    )
    return [
        (a, b, shared, shared / (total_size - shared))
        for a, b, shared, total_size in overlaps
        if 9 * shared >= 4 * total_size
    ]


def test_lookalike_users(spark, large_archive, readings):
    expected = set(brute_force_lookalikes(group_pairs(readings)))
    actual = collect_tuples(players.approx_lookalike_users(spark, large_archive))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected) > 0


def test_lookalikes_with_many_identical_libraries(spark):
    libraries = {f"copy{n}": set(range(12)) for n in range(30)}
    libraries |= {
        "near": set(range(15)),
        "far": set(range(16)),
        "few": set(range(9)),
        "few too": set(range(9)),
    }
    libraries |= {
        f"collector{size}": set(range(size)) for size in (4000, 5000, 8000, 9000)
    }
    rows = [(user, app) for user, apps in libraries.items() for app in apps]
    assert_rows_equal(
        find_lookalike_users(make_df(spark, rows, "user_id string, appid bigint")),
        brute_force_lookalikes(libraries),
    )


def test_similar_by_tags_has_high_recall(spark, large_archive, tags):
    vocabulary = sorted(set().union(*tags.values()))
    matrix = np.array(
        [[tag in app_tags for tag in vocabulary] for app_tags in tags.values()],
        dtype=float,
    )
    shared = matrix @ matrix.T
    sizes = matrix.sum(axis=1)
    jaccard = shared / (sizes[:, None] + sizes - shared) - np.eye(len(tags))
    exact_top_scores = {
        app: np.sort(row[row >= 0.5])[-10:] for app, row in zip(tags, jaccard)
    }

    similar_df = find_similar_by_tags(Views(spark, large_archive).tags())
    hits = 0
    for app, entries in group_ranked_records(similar_df, "steam_appid").items():
        sort_keys = [(-entry["jaccard"], entry["neighbour"]) for entry in entries]
        assert sort_keys == sorted(set(sort_keys)) and len(sort_keys) <= 10
        for neg_jaccard, neighbour in sort_keys:
            assert (
                neighbour != app
                and -neg_jaccard
                == len(tags[app] & tags[neighbour]) / len(tags[app] | tags[neighbour])
                >= 0.5
            )
            hits += -neg_jaccard >= exact_top_scores[app][0]
    assert hits >= 0.95 * sum(map(len, exact_top_scores.values()))


def test_player_segments_are_compact_clusters(spark, large_archive, plays, tags):
    libraries = group_pairs(row for row in plays if row[1] in tags)
    vocabulary = sorted(set().union(*tags.values()))
    users, game_counts, segments, distances = zip(
        *collect_tuples(players.player_segments(spark, large_archive))
    )
    assert dict(zip(users, game_counts)) == {
        user: len(apps) for user, apps in libraries.items()
    }

    tag_counts = (
        Counter(tag for app in libraries[user] for tag in tags[app]) for user in users
    )
    profiles = np.array(
        [[count[tag] for tag in vocabulary] for count in tag_counts], dtype=float
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    assert set(segments) == set(range(8))
    centroids = (
        profiles[np.equal(segments, segment)].mean(axis=0) for segment in range(8)
    )
    squared_distances = np.array(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    np.testing.assert_allclose(
        distances, squared_distances[segments, range(len(users))], atol=1e-9
    )
    assert np.mean(squared_distances.argmin(axis=0) == segments) >= 0.98
    assert sum(distances) <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_critic_model_beats_mean_baseline_on_holdout(spark, large_archive):
    rows = collect_records(catalog.critic_score_model(spark, large_archive))
    assert len(rows) == len(expected_rows(large_archive, "app_table"))
    assert all(0 <= row["predicted"] <= 100 for row in rows)
    assert all(
        (row["split"] == "unscored") == (row["score"] not in range(101)) for row in rows
    )
    train_mean = np.mean([row["score"] for row in rows if row["split"] == "train"])
    scores, predicted = np.array(
        [(row["score"], row["predicted"]) for row in rows if row["split"] == "test"]
    ).T
    assert np.linalg.norm(scores - predicted) <= 0.9 * np.linalg.norm(
        scores - train_mean
    )


def test_holdout_labels_do_not_leak_into_critic_model(spark, archive):
    views = Views(spark, archive)
    master_df = build_master_table(views.apps(), collect_tag_lists(views.tags()))
    perturbed_df = master_df.withColumn(
        "score", when(is_held_out("steam_appid"), 1).otherwise(col("score"))
    )
    prediction_dfs = map(estimates.estimate_critic_scores, (master_df, perturbed_df))
    original, perturbed = (
        dict(collect_tuples(df.select("steam_appid", "predicted")))
        for df in prediction_dfs
    )
    assert original == pytest.approx(perturbed)


def test_predicted_tags_beat_most_frequent_baseline(spark, large_archive, plays, tags):
    predictions = group_ranked_records(
        catalog.missing_tag_prediction(spark, large_archive), "appid"
    )
    holdout_apps = {
        app
        for (app,) in collect_tuples(
            make_df(spark, zip(tags), "appid bigint").filter(is_held_out("appid"))
        )
    }
    assert set(predictions) == {
        app
        for _, app, _, count in plays
        if count >= 5 and (app in holdout_apps or app not in tags)
    }
    assert all(
        len({entry["tag"] for entry in entries}) == len(entries) == 3
        for entries in predictions.values()
    )
    assert all(
        entry["held_out"] == (app in holdout_apps)
        for app, entries in predictions.items()
        for entry in entries
    )

    baseline_tags = {
        tag
        for tag, _ in Counter(
            tag for app in tags.keys() - holdout_apps for tag in tags[app]
        ).most_common(3)
    }
    eval_apps = holdout_apps & predictions.keys()
    hits = sum(
        entry["tag"] in tags[app] for app in eval_apps for entry in predictions[app]
    )
    assert hits >= 1.5 * sum(len(baseline_tags & tags[app]) for app in eval_apps)


def test_recommend_implicit_returns_ten_unowned_games(
    spark, large_archive, readings, plays
):
    recommendations = group_ranked_records(
        recommend.recommend_implicit(spark, large_archive), "user_id"
    )
    owned = group_pairs(readings)
    assert recommendations.keys() == group_pairs(plays).keys()
    assert all(
        len({entry["appid"] for entry in entries} - owned[user]) == 10
        for user, entries in recommendations.items()
    )
