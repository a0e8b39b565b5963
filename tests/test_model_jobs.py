"""Jobs that train, store and apply models: their results follow from the stored model and the rows it is given."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import FeatureHasher, StringIndexerModel
from pyspark.sql import functions as F

from tessera.functions.columns import grade_auc
from tessera.operators import models as M
from tessera.operators import sports as S
from tessera.operators import trips as T
from tessera.operators import web as W
from tessera.plans import sports, trips, web
from tessera.sources.store import ModelStore


@pytest.fixture(scope="module")
def sf1(data_dir):
    """The largest tables: they have purchases and enough fares in all parts."""
    return os.path.join(data_dir, "sf0.1")


def auc(labels, scores) -> float:
    """The share of pairs of a positive and a negative row that are in the right order."""
    scores, labels = np.asarray(scores), np.asarray(labels) == 1
    pairs = scores[labels][:, None] - scores[~labels][None, :]
    return float(((pairs > 0) + 0.5 * (pairs == 0)).mean())


def regression(rows, name: str) -> dict:
    """Errors on bucket 2, recomputed from the coefficients of the stored model."""
    scored = M.predict_value(ModelStore(rows.sparkSession).load(name), rows.filter("bucket = 2 AND total_fare IS NOT NULL"))
    y, p = np.array(scored.select("total_fare", "prediction").collect()).T
    mse = float(((y - p) ** 2).mean())
    return {"mean_squared_error": mse, "rmse": math.sqrt(mse), "mean_absolute_error": float(np.abs(y - p).mean()),
            "r2_score": 1 - mse / float(y.var())}


def test_fare_model_and_predictions(spark, sf1):
    got = trips.fare_model(spark, sf1).first().asDict()
    rows = T.fare_features(spark.read.parquet(f"{sf1}/taxi_trips.parquet"))
    assert got == pytest.approx(regression(rows, "fare_model"), rel=1e-9)
    predicted = trips.fare_predictions(spark, sf1)
    assert predicted.columns == [*rows.columns, "predicted_total_fare"] and predicted.count() == rows.count()
    assert predicted.filter("predicted_total_fare IS NULL OR isnan(predicted_total_fare)").isEmpty()
    error = predicted.filter("bucket = 2").agg(F.avg(F.pow(F.col("total_fare") - F.col("predicted_total_fare"), 2))).first()[0]
    assert math.isclose(error, got["mean_squared_error"], rel_tol=1e-9)


def test_displacement_improves_the_fare_model(spark, sf1):
    got = {r.model_name: r for r in trips.fare_model_compare(spark, sf1).collect()}
    rows = T.clean_trip_features(spark.read.parquet(f"{sf1}/taxi_trips.parquet"), with_bucket=True)
    for name in ("baseline", "displacement"):
        want = regression(rows, f"fare_model_{name}")
        assert (got[name].mean_squared_error, got[name].rmse) == pytest.approx((want["mean_squared_error"], want["rmse"]))
    assert got["displacement"].rmse < got["baseline"].rmse


def test_tournament_model_predictions_and_forecast(spark, sf01):
    metrics = sports.tourney_model(spark, sf01).first()
    predictions = sports.tourney_predictions(spark, sf01).collect()
    wins = [r.label == "win" for r in predictions]
    assert math.isclose(metrics.roc_auc, auc(wins, [r.prob_win for r in predictions]), rel_tol=1e-9)
    assert math.isclose(metrics.accuracy, np.mean([r.predicted_label == r.label for r in predictions]))
    assert all((r.predicted_label == "win") == (r.prob_win >= 0.5) for r in predictions)
    forecast = {tuple(r)[:4]: r.prob_win for r in sports.bracket_forecast(spark, sf01).collect()}
    games = S.mirror_outcomes(spark.read.parquet(f"{sf01}/tourney_games.parquet")).filter("season = 2024").collect()
    teams = {(r.seed, r.school_ncaa) for r in games}
    assert set(forecast) == {(*a, *b) for a in teams for b in teams if a[1] != b[1]}
    met = {(r.game_id, r.label): (r.seed, r.school_ncaa, r.opponent_seed, r.opponent_school_ncaa) for r in games}
    assert len(met) == len(predictions) > 0
    assert all(math.isclose(forecast[met[r.game_id, r.label]], r.prob_win) for r in predictions)


def test_seed_ranking_lists_the_weights_of_the_model(spark, sf01):
    for name in ("seed", "opponent_seed"):
        weights = sports.seed_weights(spark, sf01).filter(F.col("processed_input") == name).first().category_weights
        got = sports.seed_weight_ranking(spark, sf01, name).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, weights)) and len(got) >= 16
        assert [r.weight for r in got] == sorted((r.weight for r in got), reverse=True)
    assert sports.seed_weight_ranking(spark, sf01, "height").count() == 0


def test_expected_goals_per_shot_and_player(spark, sf01):
    shots = {r.id: r for r in sports.expected_goals(spark, sf01).collect()}
    features = S.shot_features(spark.read.parquet(f"{sf01}/match_events.parquet")).filter("shotDistance IS NOT NULL")
    held_out = (spark.read.parquet(f"{sf01}/soccer_matches.parquet").filter("competitionName = 'World Invitational'")
                .select(F.col("wyId").alias("matchId")))
    rows = features.join(held_out, "matchId").collect()
    assert set(shots) == {r.id for r in rows} and all(0 <= s.xg <= 1 for s in shots.values())
    alike, players = defaultdict(set), defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        alike[r.shotType, r.shotDistance, r.shotAngle].add(round(shots[r.id].xg, 12))
        players[r.playerId] = [a + b for a, b in zip(players[r.playerId], (1, r.isGoal, shots[r.id].xg))]
    assert all(len(x) == 1 for x in alike.values())
    names = {r.wyId: f"{r.firstName} {r.lastName}" for r in spark.read.parquet(f"{sf01}/soccer_players.parquet").collect()}
    got = sports.player_expected_goals(spark, sf01).collect()
    assert len(got) == len(players)
    for r in got:
        assert r.playerName == names.get(r.playerId) and [r.shots, r.goals] == players[r.playerId][:2]
        assert math.isclose(r.expected_goals, players[r.playerId][2], rel_tol=1e-9)
        assert math.isclose(r.goals_above_expected, r.goals - r.expected_goals, abs_tol=1e-12)


def test_predicted_purchases_add_up_labels(spark, sf1):
    model, _ = web.stored_purchase_model(spark, sf1)
    rows = W.purchase_features(spark.read.parquet(f"{sf1}/web_sessions.parquet"), "20170701", "20170801", keep=["fullVisitorId"])
    scored = M.predict_proba(model, rows, "p").collect()
    for job, key in [(web.predicted_purchases_by_country, "country"), (web.predicted_purchases_by_visitor, "fullVisitorId")]:
        totals = defaultdict(int)
        for r in scored:
            totals[r[key]] += r.p >= 0.5
        want = sorted(totals.items(), key=lambda t: (-t[1], t[0]))[:10]
        assert sorted(map(tuple, job(spark, sf1).collect()), key=lambda t: (-t[1], t[0])) == want


def test_return_buyer_models_and_ranking(spark, sf1):
    sessions = spark.read.parquet(f"{sf1}/web_sessions.parquet")
    got = {r.model_name: r for r in web.return_buyer_model_compare(spark, sf1).collect()}
    for name, features in [("baseline", W.first_visit_features), ("session_features", W.session_features)]:
        model = ModelStore(spark).load(f"return_buyer_{name}")
        rows = M.predict_proba(model, features(sessions, "20170501", "20170630"), "p").collect()
        want = auc([r.will_buy_on_return_visit for r in rows], [r.p for r in rows])
        assert math.isclose(got[name].roc_auc, want, rel_tol=1e-9)
        assert got[name].model_quality == spark.range(1).select(grade_auc(F.lit(want))).first()[0]
    # where a visitor came from has no bound, so the model keeps no list of it
    lists = [c for s in model.stages if isinstance(s, StringIndexerModel) for c in s.getInputCols()]
    hashed = [c for s in model.stages if isinstance(s, FeatureHasher) for c in s.getInputCols()]
    assert hashed == ["source", "medium"] and not set(lists) & set(hashed)
    ranked = web.rank_prospects(spark, sf1).collect()
    eligible = W.session_features(sessions, "20170701", "20170801").select("fullVisitorId", "visitId").collect()
    assert sorted((r.fullVisitorId, r.visitId) for r in ranked) == sorted(map(tuple, eligible)) and ranked
    assert ranked == sorted(ranked, key=lambda r: (-r.probability, r.fullVisitorId, r.visitId))
    assert all(r.predicted_will_buy_on_return_visit == (r.probability >= 0.5) for r in ranked)


def test_hashed_inputs_are_learned(spark):
    # made-up sites, of which every third sells
    rows = spark.range(3000).selectExpr("concat('site', id % 300) site", "cast(id % 300 % 3 = 0 as int) label", "id % 7 x")
    model = M.fit_classifier(rows, "label", 1, M.FeatureSpec(["x"], [], ["site"]))
    scored = M.predict_proba(model, rows).select("label", M.PROB).collect()
    assert auc([r.label for r in scored], [r[1] for r in scored]) > 0.97
    assert M.model_spec(model).hashed == ["site"]
    unknown = spark.createDataFrame([(None, 1), ("new", 1)], "site string, x int")
    assert all(0 < r[M.PROB] < 1 for r in M.predict_proba(model, unknown).collect())
