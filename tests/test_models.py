"""Validate the factor model and its serving queries against NumPy on the full sample archive."""

import hashlib
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from playshelf.plans import queries as plans
from playshelf.recommend import queries, serving
from playshelf.recommend.model import FactorModel, RatingMatrix, fold_in_new_users
from playshelf.settings import Training
from playshelf.sources.scratch import materialize
from playshelf.streaming.queries import stream_recommendations
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    expected_rows,
    make_df,
    group_pairs,
    group_ranked_records,
    collect_records,
    spark_setting,
    collect_tuples,
    without_broadcasts,
)

RATINGS_SCHEMA = "user_id string, appid bigint, playtime bigint"


@pytest.fixture(scope="module")
def ratings(archive) -> list[tuple]:
    return expected_rows(archive, "inventory_ratings")


@pytest.fixture(scope="module")
def owned(archive) -> dict:
    return group_pairs(
        (entry["user_id"], entry["appid"])
        for entry in collect_records(run_reference_sql(archive, "chosen_entries"))
    )


@pytest.fixture(scope="module")
def factors(spark, archive) -> list[dict]:
    return collect_records(queries.als_factors(spark, archive))


@pytest.fixture(scope="module")
def users(factors) -> dict:
    return {
        row["id"]: np.array(row["factors"]) for row in factors if row["side"] == "user"
    }


@pytest.fixture(scope="module")
def apps(factors) -> dict:
    return {
        int(row["id"]): np.array(row["factors"])
        for row in factors
        if row["side"] == "app"
    }


@pytest.fixture(scope="module")
def response_vectors(archive, apps) -> dict:
    """Map each user in the latest crawl to (selected response ID, valid entry count, factor vector)."""
    result = {}
    for response_id, user_id, games in expected_rows(archive, "deciding_responses"):
        entries = (
            (game.get("appid"), game.get("playtime_forever"))
            for game in map(json.loads, games or [])
        )
        valid_entries = [
            (app, minutes)
            for app, minutes in entries
            if app in apps and type(minutes) is int and minutes > 0
        ]
        if valid_entries:
            result[user_id] = (
                response_id,
                len(valid_entries),
                solve_reference_vector(valid_entries, apps),
            )
    return result


def collect_vectors(factors_df) -> dict:
    return {key: np.array(vector) for key, _, vector in collect_tuples(factors_df)}


def solve_reference_vector(
    rating_pairs: list[tuple], fixed_factors: dict, regularisation: float = 0.01
) -> np.ndarray:
    matrix = np.array([fixed_factors[key] for key, _ in rating_pairs])
    targets = np.array([rating for _, rating in rating_pairs])
    return np.linalg.solve(
        matrix.T @ matrix
        + regularisation * len(rating_pairs) * np.eye(matrix.shape[1]),
        matrix.T @ targets,
    )


def assert_vector_close(actual, expected, tolerance: float = 1e-4) -> None:
    assert np.linalg.norm(np.array(actual) - expected) <= tolerance * np.linalg.norm(
        expected
    )


def assert_top_k(
    rankings: dict,
    query_vectors: dict,
    candidates: dict,
    id_col="appid",
    barred=None,
    score_col="score",
) -> None:
    """Assert that each query's ranking holds the top ten eligible candidates by dot product, in descending order."""
    assert set(rankings) <= set(query_vectors)
    matrix = np.array(list(candidates.values()))
    for query_id, vector in query_vectors.items():
        scores = dict(zip(candidates, matrix @ vector))
        eligible = {
            candidate: score
            for candidate, score in scores.items()
            if not barred or candidate not in barred[query_id]
        }
        actual = {
            entry[id_col]: entry[score_col] for entry in rankings.get(query_id, [])
        }
        assert actual == pytest.approx(
            {candidate: eligible[candidate] for candidate in actual}, rel=1e-4
        )
        assert list(actual.values()) == sorted(actual.values(), reverse=True)
        assert list(actual.values()) == pytest.approx(
            sorted(eligible.values(), reverse=True)[:10], rel=1e-4
        )


def is_held_out(user_id: str, appid: int) -> bool:
    return hashlib.md5(f"{user_id}:{appid}".encode()).hexdigest()[0] in "012"


def make_two_genre_players(spark):
    """Build synthetic ratings in which each user plays six of the eight games in their genre."""
    rows = [
        (
            f"user{user}",
            2**40 + 100 * (user % 2) + (user // 2 + step) % 8,
            50 + 10 * step,
        )
        for user in range(48)
        for step in range(6)
    ]
    return materialize(make_df(spark, rows, RATINGS_SCHEMA)), rows


def test_factors_cover_all_rated_users_and_apps(factors, ratings):
    counts = Counter(("user", user) for user, _, _ in ratings) + Counter(
        ("app", str(app)) for _, app, _ in ratings
    )
    assert {(row["side"], row["id"]): row["ratings"] for row in factors} == counts
    assert all(
        len(row["factors"]) == 5 and np.isfinite(row["factors"]).all()
        for row in factors
    )


def test_user_vectors_minimise_loss(users, apps, ratings):
    ratings_by_user = defaultdict(list)
    for user, app, playtime in ratings:
        ratings_by_user[user].append((app, playtime))
    for user, vector in users.items():
        assert_vector_close(vector, solve_reference_vector(ratings_by_user[user], apps))


def test_model_is_independent_of_input_order_and_partitioning(spark, ratings, users):
    model = RatingMatrix(
        materialize(make_df(spark, ratings[::-1], RATINGS_SCHEMA).repartition(3))
    ).fit()
    for user, vector in collect_vectors(model.users).items():
        assert_vector_close(vector, users[user], 1e-9)


@pytest.mark.parametrize(("per_block", "partitions"), [(100, "8"), (3_000, "11")])
def test_model_is_independent_of_block_size_and_shuffle_partitions(
    spark, ratings, users, per_block, partitions
):
    with spark_setting(
        spark, "spark.sql.shuffle.partitions", partitions
    ), without_broadcasts(spark):
        model = RatingMatrix(
            materialize(make_df(spark, ratings, RATINGS_SCHEMA)), per_block=per_block
        ).fit()
    for user, vector in collect_vectors(model.users).items():
        assert_vector_close(vector, users[user], 1e-5)


def test_implicit_user_vectors_and_top_k_match_reference(spark, small_archive):
    holdings = [
        (*row[:2], max(row[2] or 0, 0))
        for row in expected_rows(small_archive, "read_holdings")
    ]
    model = serving.fit_implicit_model(
        make_df(spark, holdings, "user_id string, appid bigint, minutes bigint")
    )
    users = collect_vectors(model.users)
    apps = collect_vectors(model.apps)
    config = model.training
    matrix = np.array(list(apps.values()))
    minutes = {(user, app): value for user, app, value in holdings}
    for user, vector in users.items():
        log_minutes = np.log1p([minutes.get((user, app), 0) for app in apps])
        weighted = matrix.T * (1 + config.confidence * log_minutes)
        ridge = config.regularisation * sum(log_minutes > 0)
        assert_vector_close(
            vector,
            np.linalg.solve(
                weighted @ matrix + ridge * np.eye(len(vector)),
                weighted @ (log_minutes > 0),
            ),
        )
    rankings = group_ranked_records(
        queries.recommend_implicit(spark, small_archive), "user_id"
    )
    assert_top_k(rankings, users, apps, barred=group_pairs(holdings))


def test_recommend_games(spark, archive, users, apps):
    assert_top_k(
        group_ranked_records(plans.recommend_games(spark, archive), "user_id"),
        users,
        apps,
    )


def test_recommend_listed_users(spark, archive, users, apps):
    listed_users = {
        user: users[user]
        for user, _ in expected_rows(archive, "user_id_list")
        if user in users
    }
    assert_top_k(
        group_ranked_records(queries.recommend_listed_users(spark, archive), "user_id"),
        listed_users,
        apps,
    )


def test_recommend_unowned(spark, archive, users, apps, owned):
    assert_top_k(
        group_ranked_records(queries.recommend_unowned(spark, archive), "user_id"),
        users,
        apps,
        barred=owned,
    )


def test_app_audiences(spark, archive, users, apps, owned):
    owners = group_pairs(
        (app, user) for user, library in owned.items() for app in library
    )
    assert_top_k(
        group_ranked_records(queries.app_audiences(spark, archive), "appid"),
        apps,
        users,
        "user_id",
        owners,
    )


def test_similar_games_by_factors(spark, archive, apps):
    unit_vectors = {
        app: vector / np.linalg.norm(vector) for app, vector in apps.items()
    }
    rankings = group_ranked_records(
        queries.similar_games_by_factors(spark, archive), "appid"
    )
    assert_top_k(
        rankings,
        unit_vectors,
        unit_vectors,
        "neighbour",
        {app: {app} for app in apps},
        "cosine",
    )
    assert all(
        -1 <= entry["cosine"] <= 1 for entries in rankings.values() for entry in entries
    )


def test_recommend_by_platform(spark, archive, users, apps):
    catalog = {
        app["steam_appid"]: app
        for app in collect_records(run_reference_sql(archive, "app_table"))
    }
    games = {
        key: app
        for key, app in catalog.items()
        if app["type"] == "game" and app["release_date"] and key in apps
    }
    rankings = group_ranked_records(
        queries.recommend_by_platform(spark, archive), "platform", "user_id"
    )
    for platform in ("windows", "mac", "linux"):
        candidates = {key: apps[key] for key, app in games.items() if app[platform]}
        assert_top_k(
            {
                user: entries
                for (name, user), entries in rankings.items()
                if name == platform
            },
            users,
            candidates,
        )
    assert all(
        entry["name"] == catalog[entry["appid"]]["name"]
        for entries in rankings.values()
        for entry in entries
    )


def test_approx_recommendations_have_high_recall(spark, archive, users, apps):
    rankings = group_ranked_records(
        queries.approx_recommend_games(spark, archive), "user_id"
    )
    matrix, hits = np.array(list(apps.values())), 0
    for user, vector in users.items():
        assert len({entry["appid"] for entry in rankings[user]}) == 10
        assert all(
            entry["score"] == pytest.approx(vector @ apps[entry["appid"]])
            for entry in rankings[user]
        )
        hits += sum(
            entry["score"] >= np.sort(matrix @ vector)[-10] - 1e-6
            for entry in rankings[user]
        )
    assert hits >= 0.97 * 10 * len(users)


def test_backlog_scores(spark, archive, users, apps, owned, ratings):
    played = group_pairs(ratings)
    expected = [
        (
            user,
            app,
            app in apps,
            float(users[user] @ apps[app]) if app in apps else None,
        )
        for user, library in owned.items()
        for app in library - played[user]
    ]
    assert_rows_equal(queries.backlog_scores(spark, archive), expected)


def test_fold_in_computes_vectors_for_new_users(
    spark, archive, users, response_vectors
):
    rows = collect_tuples(queries.als_fold_in(spark, archive))
    assert sorted(user for user, _, _ in rows) == sorted(
        set(response_vectors) - set(users)
    )
    for user, count, vector in rows:
        assert count == response_vectors[user][1]
        assert_vector_close(vector, response_vectors[user][2])


def test_stream_recommendations_use_selected_response(
    spark, archive, apps, response_vectors
):
    rankings = group_ranked_records(stream_recommendations(spark, archive), "user_id")
    assert_top_k(
        rankings,
        {user: vector for user, (_, _, vector) in response_vectors.items()},
        apps,
    )
    assert all(
        entry["response_id"] == response_vectors[user][0]
        for user in rankings
        for entry in rankings[user]
    )


def test_refresh_compares_previous_and_current_recommendations(
    spark, archive, users, apps
):
    entries = collect_records(run_reference_sql(archive, "inventory_entries"))
    latest_run_at = max(entry["run_at"] for entry in entries)
    existing_users = {
        entry["user_id"]
        for entry in entries
        if entry["minutes"] and (latest_run_at - entry["run_at"]).days >= 7
    }
    rows = collect_tuples(plans.recommendation_refresh(spark, archive))
    for user, is_new, old, new, retained in rows:
        assert is_new == (old is None) == (user not in existing_users)
        assert retained == len(set(old or []) & set(new))
    rankings = {
        user: [
            {"appid": app, "score": round(users[user] @ apps[app], 6)} for app in new
        ]
        for user, _, _, new, _ in rows
    }
    assert_top_k(rankings, users, apps)


@pytest.mark.parametrize("per_block", [1_000, 4], ids=["whole_keys", "divided_keys"])
def test_training_ends_with_optimal_user_vectors(spark, per_block):
    ratings_df, rows = make_two_genre_players(spark)
    model = RatingMatrix(ratings_df, per_block=per_block).fit(
        Training(factors=3, iterations=2)
    )
    app_vectors = collect_vectors(model.apps)
    for user, vector in collect_vectors(model.users).items():
        assert_vector_close(
            vector,
            solve_reference_vector(
                [(app, minutes) for user_id, app, minutes in rows if user_id == user],
                app_vectors,
            ),
        )


@pytest.mark.parametrize("per_block", [1_000, 4], ids=["whole_keys", "divided_keys"])
def test_implicit_model_recovers_genre_preferences(spark, per_block):
    ratings_df, rows = make_two_genre_players(spark)
    config = Training(factors=2, iterations=3, regularisation=0.05, confidence=0.05)
    model = RatingMatrix(ratings_df, per_block=per_block).fit(config)
    for user, _, app, _ in collect_tuples(
        serving.recommend(model, k=2, owned=ratings_df)
    ):
        assert (app - 2**40) // 100 == int(user.removeprefix("user")) % 2

    app_vectors = collect_vectors(model.apps)
    matrix = np.array(list(app_vectors.values()))
    minutes = np.array(
        [
            sum(row[2] for row in rows if row[:2] == ("user0", app))
            for app in app_vectors
        ]
    )
    weighted = matrix.T * (1 + 0.05 * minutes)
    expected = np.linalg.solve(
        weighted @ matrix + 0.05 * 6 * np.eye(2), weighted @ (minutes > 0)
    )
    assert_vector_close(collect_vectors(model.users)["user0"], expected)


def test_fold_in_appends_new_users_and_preserves_saved_factors(spark, tmp_path):
    path = str(tmp_path / "model")
    config = Training(factors=2, iterations=1)
    model = RatingMatrix(make_two_genre_players(spark)[0]).fit(config)
    model.save(path)
    new_ratings_df = make_df(
        spark,
        [("user0", 2**40, 9), ("new", 2**40, 9), ("new", 5, 9), ("lost", 5, 9)],
        RATINGS_SCHEMA,
    )
    added_users = collect_tuples(fold_in_new_users(new_ratings_df, path))
    assert [row[:2] for row in added_users] == [("new", 1)]
    assert fold_in_new_users(new_ratings_df, path).isEmpty()

    loaded = FactorModel.load(spark, path)
    assert loaded.training == config
    assert_rows_equal(loaded.users, collect_tuples(model.users) + added_users)
    assert_rows_equal(loaded.apps, collect_tuples(model.apps))
    with pytest.raises(FileExistsError):
        model.save(path)


def test_recommendation_count_is_capped_by_catalog_size(spark):
    ratings_df = make_df(
        spark, [("a", 1, 5), ("a", 1, 7), ("b", -(2**63), 2**40)], RATINGS_SCHEMA
    )
    counts_df = (
        serving.recommend(RatingMatrix(ratings_df).fit())
        .groupBy("user_id")
        .agg(count_distinct("appid"))
    )
    assert_rows_equal(counts_df, [("a", 2), ("b", 2)])
