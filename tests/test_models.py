"""Model operators: exact metrics, weights that reproduce scores, save/load, repeatable splits."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from tessera.functions.columns import grade_auc, hash_bucket
from tessera.operators import models as M
from tessera.plans import sports, web
from tessera.sources.store import ModelStore


def _brute_auc(y, p):
    pos = [pi for yi, pi in zip(y, p) if yi == 1]
    neg = [pi for yi, pi in zip(y, p) if yi == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_classification_metrics_match_brute_force(spark):
    # made-up scores with ties across classes and a NULL label that must be ignored
    rows = [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.3), (0, 0.7), (1, 0.2), (0, 0.1), (None, 0.5), (1, 0.9)]
    df = spark.createDataFrame(rows, "y int, p double")
    got = M.classification_metrics(df, F.col("y"), "p")
    ys = [r[0] for r in rows if r[0] is not None]
    ps = [r[1] for r in rows if r[0] is not None]
    assert math.isclose(got["roc_auc"], _brute_auc(ys, ps), rel_tol=1e-12)
    pred = [1 if p >= 0.5 else 0 for p in ps]
    tp = sum(1 for a, b in zip(ys, pred) if a == b == 1)
    assert math.isclose(got["precision"], tp / sum(pred))
    assert math.isclose(got["recall"], tp / sum(ys))
    assert math.isclose(got["accuracy"], sum(1 for a, b in zip(ys, pred) if a == b) / len(ys))
    ll = -np.mean([y * math.log(p) + (1 - y) * math.log(1 - p) for y, p in zip(ys, ps)])
    assert math.isclose(got["log_loss"], ll, rel_tol=1e-9)


def test_auc_undefined_with_one_class(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.4)], "y int, p double")
    assert M.classification_metrics(df, F.col("y"), "p")["roc_auc"] is None


def test_grade_bounds_are_strict(spark):
    vals = [0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6, 0.5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "a double")
           .select(grade_auc("a")).collect()]
    assert got == ["good", "fair", "fair", "decent", "decent", "not great", "not great", "poor", "poor"]


def test_regression_metrics_law(spark, sf01):
    row = spark.createDataFrame([(1.0, 2.0), (3.0, 2.5), (5.0, 5.5)], "y double, p double")
    m = M.regression_metrics(row, "y", "p")
    assert math.isclose(m["rmse"] ** 2, m["mean_squared_error"])
    assert math.isclose(m["mean_squared_error"], (1 + 0.25 + 0.25) / 3)


def test_seed_weights_reproduce_scores(spark, sf01):
    w = {r.processed_input: r for r in sports.seed_weights(spark, sf01).collect()}
    model = ModelStore(spark).load("seed_model")
    rows = sports.S.mirror_outcomes(sports.read_table(spark, sf01, "tourney_games")).limit(50)
    scored = M.predict_proba(model, rows).select("seed", "opponent_seed", M.PROB).collect()
    seed_w = {c.category: c.weight for c in w["seed"].category_weights}
    opp_w = {c.category: c.weight for c in w["opponent_seed"].category_weights}
    for r in scored:
        z = w["__INTERCEPT__"].weight + seed_w.get(r.seed, 0.0) + opp_w.get(r.opponent_seed, 0.0)
        assert math.isclose(1 / (1 + math.exp(-z)), r[M.PROB], rel_tol=1e-6, abs_tol=1e-9)


def test_stored_model_reload_gives_same_predictions(spark, sf01):
    web.purchase_model(spark, sf01)
    model = ModelStore(spark).load("purchase_model")
    rows = web.web.purchase_features(web.read_table(spark, sf01, "web_sessions"), keep=["visitId"])
    a = sorted(M.predict_proba(model, rows).select("visitId", M.PROB).collect())
    b = sorted(M.predict_proba(ModelStore(spark).load("purchase_model"), rows).select("visitId", M.PROB).collect())
    assert a == b


def test_purchase_metrics_in_range_and_graded(spark, data_dir):
    row = web.purchase_model(spark, os.path.join(data_dir, "sf0.1")).first()
    for c in ["precision", "recall", "accuracy", "f1_score"]:
        assert 0.0 <= row[c] <= 1.0
    assert row.roc_auc > 0.8
    assert row.model_quality in ("good", "fair")


def test_hash_bucket_is_stable_under_repartitioning(spark, sf01):
    trips = spark.read.parquet(os.path.join(sf01, "taxi_trips.parquet")).select("pickup_datetime")
    a = trips.select("pickup_datetime", hash_bucket("pickup_datetime").alias("b"))
    b = trips.repartition(7).select("pickup_datetime", hash_bucket("pickup_datetime").alias("b"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.agg(F.min("b"), F.max("b")).first() == (0, 999) or a.agg(F.max("b")).first()[0] < 1000


def test_seeded_split_is_disjoint_and_complete(spark, sf01):
    users = spark.read.parquet(os.path.join(sf01, "shop_users.parquet")).select(F.col("id").alias("user_id"))
    train, rest = M.seeded_split(users, "user_id", 0.8, 42)
    t, r = {x[0] for x in train.collect()}, {x[0] for x in rest.collect()}
    assert not (t & r) and len(t | r) == users.count()
    assert {x[0] for x in M.seeded_split(users.repartition(5), "user_id", 0.8, 42)[0].collect()} == t


def test_sql_shot_functions_equal_column_functions(spark, sf01):
    from tessera.operators import sports as S

    S.register_sql_functions(spark)
    shots = S.shot_features(spark.read.parquet(f"{sf01}/match_events.parquet")).filter("shotDistance IS NOT NULL")
    ev = spark.read.parquet(f"{sf01}/match_events.parquet").select(
        "id", F.expr("shot_distance(get(positions, 0).x, get(positions, 0).y)").alias("d"),
        F.expr("shot_angle(get(positions, 0).x, get(positions, 0).y)").alias("a"))
    for r in shots.join(ev, "id").collect():
        assert abs(r.d - r.shotDistance) < 1e-9 and abs(r.a - r.shotAngle) < 1e-9


def test_prediction_request_body_round_trips(spark):
    import base64
    import json

    from tessera.operators.inference import prediction_requests

    data = bytes(range(256)) * 40  # made-up image bytes, long enough for line-broken base64
    df = spark.createDataFrame([("a.png", bytearray(data))], "path string, content binary")
    body = json.loads(prediction_requests(df).first().request)
    assert base64.b64decode(body["instances"][0]["content"]) == data
