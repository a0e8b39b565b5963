"""Tournament and soccer jobs (see ``tessera.plans.web`` for conventions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators import sports as S
from tessera.plans.stored import model_for
from tessera.sources.tables import read_table


def games_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Tournament games per season."""
    return S.games_per_season(read_table(spark, root, "tourney_games"))


GAMES_PER_SEASON_SQL = """
SELECT season, count(*) AS games_per_tournament FROM tourney_games GROUP BY 1 ORDER BY 1
"""


def mirror_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """A win row and a loss row per game."""
    return S.mirror_outcomes(read_table(spark, root, "tourney_games"))


def _side_sql(label: str, me: str, other: str) -> str:
    cols = ", ".join(f"{me}_{c} AS {c}" for c in S.SIDE_COLUMNS)
    opp = ", ".join(f"{other}_{c} AS opponent_{c}" for c in S.SIDE_COLUMNS)
    return (f"SELECT game_id, '{label}' AS label, season, round, days_from_epoch, game_date, day, {cols}, {opp} "
            f"FROM tourney_games")


MIRROR_OUTCOMES_SQL = f"{_side_sql('win', 'win', 'lose')} UNION ALL {_side_sql('loss', 'lose', 'win')}"


def matchup_features(spark: SparkSession, root: str) -> DataFrame:
    """Mirrored outcomes from 2014 on with both sides' pace and efficiency statistics."""
    outcomes = S.mirror_outcomes(read_table(spark, root, "tourney_games"))
    return S.matchup_features(outcomes, read_table(spark, root, "team_stats"))


_STATS = ", ".join(S.STAT_COLUMNS)
MATCHUP_FEATURES_SQL = f"""
WITH m AS ({MIRROR_OUTCOMES_SQL}),
st AS (SELECT season, school_ncaa, min(struct_pack({", ".join(f"{c} := {c}" for c in S.STAT_COLUMNS)})) AS s
       FROM team_stats GROUP BY 1, 2)
SELECT m.game_id, m.season, m.label, m.seed, m.school_ncaa,
       {", ".join(f"a.s.{c} AS {c}" for c in S.STAT_COLUMNS)},
       m.opponent_seed, m.opponent_school_ncaa,
       {", ".join(f"b.s.{c} AS opp_{c}" for c in S.STAT_COLUMNS)},
       {", ".join(f"b.s.{c} - a.s.{c} AS {d}" for c, d in zip(S.STAT_COLUMNS, S.DIFF_NAMES))}
FROM m
LEFT JOIN st a ON m.season = a.season AND m.school_ncaa = a.school_ncaa
LEFT JOIN st b ON m.season = b.season AND m.opponent_school_ncaa = b.school_ncaa
WHERE m.season >= 2014
"""


def penalty_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Penalty success per player with at least five attempts."""
    return S.penalty_success_rate(read_table(spark, root, "match_events"),
                                  read_table(spark, root, "soccer_players"))


PENALTY_SUCCESS_RATE_SQL = """
WITH p AS (
  SELECT playerId, coalesce(list_contains(list_transform(tags, lambda t: t.id), 101), false) AS goal
  FROM match_events WHERE eventName = 'Free Kick' AND subEventName = 'Penalty'),
g AS (SELECT playerId, count(*) AS numPKAtt, count_if(goal) AS numPKGoals FROM p GROUP BY 1 HAVING count(*) >= 5)
SELECT g.playerId, pl.firstName || ' ' || pl.lastName AS playerName, g.numPKAtt, g.numPKGoals,
       g.numPKGoals / g.numPKAtt AS PKSuccessRate
FROM g LEFT JOIN soccer_players pl ON g.playerId = pl.wyId
ORDER BY PKSuccessRate DESC, numPKAtt DESC, playerId
"""


def shot_features(spark: SparkSession, root: str) -> DataFrame:
    """Goal flag, distance and angle of every shot."""
    return S.shot_features(read_table(spark, root, "match_events"))


SHOT_FEATURES_SQL = """
WITH s AS (
  SELECT id, matchId, playerId, subEventName AS shotType,
         coalesce(list_contains(list_transform(tags, lambda t: t.id), 101), false) AS isGoal,
         CAST(positions[1].x AS DOUBLE) * 1.09 AS px, CAST(positions[1].y AS DOUBLE) * 0.54 AS py,
         CAST(positions[1].x AS DOUBLE) AS x, CAST(positions[1].y AS DOUBLE) AS y
  FROM match_events
  WHERE eventName = 'Shot' OR (eventName = 'Free Kick' AND subEventName IN ('Free kick shot', 'Penalty')))
SELECT id, matchId, playerId, shotType, isGoal,
       sqrt(((100 - x) * 1.09) ^ 2 + ((45 - y) * 0.54) ^ 2) AS shotDistance,
       degrees(atan2(abs((109 - px) * (24.3 + 3.66 - py) - (24.3 - 3.66 - py) * (109 - px)),
                     (109 - px) * (109 - px) + (24.3 - 3.66 - py) * (24.3 + 3.66 - py))) AS shotAngle
FROM s
"""


def goal_rate_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Shots, goals and goal share per whole-metre distance up to 50 m."""
    return S.goal_rate_by_distance(S.shot_features(read_table(spark, root, "match_events")))


GOAL_RATE_BY_DISTANCE_SQL = f"""
WITH f AS ({SHOT_FEATURES_SQL})
SELECT CAST(round(shotDistance, 0) AS DOUBLE) AS ShotDistRound0, count(*) AS numShots,
       count_if(isGoal) AS numGoals, count_if(isGoal) / count(*) AS goalPct
FROM f WHERE shotDistance <= 50 GROUP BY 1 ORDER BY 1
"""


# --- models -------------------------------------------------------------------------------------------

TOURNEY_SPEC = M.FeatureSpec(
    numeric=S.STAT_COLUMNS + [f"opp_{c}" for c in S.STAT_COLUMNS] + S.DIFF_NAMES,
    categorical=["seed", "school_ncaa", "opponent_seed", "opponent_school_ncaa"])
SEED_SPEC = M.FeatureSpec(numeric=[], categorical=["seed", "opponent_seed"])
HOLDOUT_SEASON = 2024


def _matchups(spark: SparkSession, root: str) -> DataFrame:
    return S.matchup_features(S.mirror_outcomes(read_table(spark, root, "tourney_games")),
                              read_table(spark, root, "team_stats"))


def _tourney_model(spark: SparkSession, root: str):
    rows = _matchups(spark, root)

    def train():
        model = M.fit_classifier(rows.filter(F.col("season").between(2014, HOLDOUT_SEASON - 1)), "label", "win",
                                 TOURNEY_SPEC)
        scored = M.predict_proba(model, rows.filter(F.col("season") == HOLDOUT_SEASON))
        return model, M.classification_metrics(scored, (F.col("label") == "win").cast("double"))

    return model_for(spark, "tourney_model", root, train, ["tourney_games", "team_stats"])


def tourney_model(spark: SparkSession, root: str) -> DataFrame:
    """Win/loss classifier on matchup features; metrics on the held-out 2024 season, stored with the model."""
    _, metrics = _tourney_model(spark, root)
    return M.metrics_frame(spark, metrics, M.CLASSIFIER_METRICS)


def tourney_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted outcome and win probability of every 2024 mirrored row."""
    model, _ = _tourney_model(spark, root)
    scored = M.predict_proba(model, _matchups(spark, root).filter(F.col("season") == HOLDOUT_SEASON), "prob_win")
    return scored.select("game_id", "label",
                         F.when(F.col("prob_win") >= 0.5, "win").otherwise("loss").alias("predicted_label"),
                         "prob_win")


def bracket_forecast(spark: SparkSession, root: str, season: int = HOLDOUT_SEASON) -> DataFrame:
    """The probability that each team of a tournament beats each other one, whether or not they met."""
    model, _ = _tourney_model(spark, root)
    games = read_table(spark, root, "tourney_games").filter(F.col("season") == season)
    teams = S.mirror_outcomes(games).select("season", "seed", "school_ncaa").distinct()
    opponents = teams.select("season", *[F.col(c).alias(f"opponent_{c}") for c in ("seed", "school_ncaa")])
    pairs = (teams.join(opponents, "season").filter("school_ncaa != opponent_school_ncaa")
             .withColumns({"game_id": F.lit(None).cast("string"), "label": F.lit(None).cast("string")}))
    features = S.matchup_features(pairs, read_table(spark, root, "team_stats"), season)
    return M.predict_proba(model, features, "prob_win").select(
        "seed", "school_ncaa", "opponent_seed", "opponent_school_ncaa", "prob_win")


def _seed_model(spark: SparkSession, root: str):
    rows = S.mirror_outcomes(read_table(spark, root, "tourney_games")).filter(F.col("season") < HOLDOUT_SEASON)
    return model_for(spark, "seed_model", root, lambda: (M.fit_classifier(rows, "label", "win", SEED_SPEC), {}),
                     ["tourney_games"])[0]


def seed_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of a seeds-only win classifier, per input and per seed value."""
    return M.weights(spark, _seed_model(spark, root))


def seed_weight_ranking(spark: SparkSession, root: str, model_input: str = "seed") -> DataFrame:
    """The seeds by what they add to a team's chances, best first."""
    weights = M.weights(spark, _seed_model(spark, root)).filter(F.col("processed_input") == model_input)
    return weights.select(F.inline("category_weights")).orderBy(F.desc("weight"), "category")


XG_SPEC = M.FeatureSpec(numeric=["shotDistance", "shotAngle"], categorical=["shotType"])


def _scored_shots(spark: SparkSession, root: str, holdout: str) -> DataFrame:
    """The shots of one competition with ``xg`` from the stored model, which is fitted on all others."""
    shots = S.shot_features(read_table(spark, root, "match_events")).filter(F.col("shotDistance").isNotNull())
    matches = read_table(spark, root, "soccer_matches").select(F.col("wyId").alias("matchId"), "competitionName")
    rows = shots.join(matches, "matchId").filter(F.col("competitionName").isNotNull())
    model, _ = model_for(spark, f"expected_goals_{holdout}", root,
                         lambda: (M.fit_classifier(rows.filter(F.col("competitionName") != holdout), "isGoal",
                                                   True, XG_SPEC), {}), ["match_events", "soccer_matches"])
    return M.predict_proba(model, rows.filter(F.col("competitionName") == holdout), "xg")


def expected_goals(spark: SparkSession, root: str, holdout: str = "World Invitational") -> DataFrame:
    """Expected-goals model fitted outside one competition, scoring every shot of that competition."""
    return _scored_shots(spark, root, holdout).select("id", "isGoal", "xg")


def player_expected_goals(spark: SparkSession, root: str, holdout: str = "World Invitational") -> DataFrame:
    """Goals of each player in one competition against the goals to be expected from their shots."""
    return S.player_expected_goals(_scored_shots(spark, root, holdout), read_table(spark, root, "soccer_players"))
