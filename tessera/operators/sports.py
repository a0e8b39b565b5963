"""Tournament and soccer analytics: game counts, mirrored outcomes, matchup statistics, penalties and shots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import first_element
from tessera.sources.tables import contains_id

#: Per-side team columns of a game, copied to the mirrored rows.
SIDE_COLUMNS = ["seed", "market", "name", "alias", "school_ncaa"]
#: Game columns copied to both mirrored rows.
GAME_COLUMNS = ["game_id", "season", "round", "days_from_epoch", "game_date", "day"]
#: Team statistics joined for each side of a matchup, with the names of their differences.
STAT_COLUMNS = ["pace_rank", "poss_40min", "pace_rating", "efficiency_rank", "pts_100poss", "efficiency_rating"]
DIFF_NAMES = ["pace_rank_diff", "pace_stat_diff", "pace_rating_diff", "eff_rank_diff", "eff_stat_diff",
              "eff_rating_diff"]

#: Goal tag of an event, and the pitch geometry in metres: length 109 (x from 0 to 100), width 54
#: (y from 0 to 100), goal centre at y = 45, goal mouth 7.32 wide.
GOAL_TAG = 101
PITCH_X = 1.09
PITCH_Y = 0.54
GOAL_Y = 45.0
HALF_GOAL = 3.66


def games_per_season(games: DataFrame) -> DataFrame:
    return (games.groupBy("season").agg(F.count(F.lit(1)).alias("games_per_tournament")).orderBy("season"))


def mirror_outcomes(games: DataFrame) -> DataFrame:
    """A ``win`` row and a ``loss`` row per game, sides swapped, from one scan (``inline`` of two structs)."""
    def side(label: str, me: str, other: str) -> Column:
        fields = [F.lit(label).alias("label")]
        fields += [F.col(f"{me}_{c}").alias(c) for c in SIDE_COLUMNS]
        fields += [F.col(f"{other}_{c}").alias(f"opponent_{c}") for c in SIDE_COLUMNS]
        return F.struct(*fields)

    out = games.select(*GAME_COLUMNS, F.inline(F.array(side("win", "win", "lose"), side("loss", "lose", "win"))))
    return out.select("game_id", "label", "season", "round", "days_from_epoch", "game_date", "day",
                      *SIDE_COLUMNS, *[f"opponent_{c}" for c in SIDE_COLUMNS])


def team_stats_by_school(stats: DataFrame) -> DataFrame:
    """One statistics row per (season, school); repeated copies collapse deterministically."""
    best = F.min(F.struct(*[F.col(c) for c in STAT_COLUMNS])).alias("s")
    return stats.groupBy("season", "school_ncaa").agg(best).select("season", "school_ncaa", "s.*")


def matchup_features(outcomes: DataFrame, stats: DataFrame, min_season: int = 2014) -> DataFrame:
    """Mirrored outcomes with both sides' statistics and opponent-minus-team differences.

    The statistics table (one row per season and school) is joined twice, once per role; it is broadcast
    when its size is checked to be small, else both joins shuffle on (season, school).
    """
    per_school = team_stats_by_school(stats)
    mine = per_school.select(F.col("season").alias("_s1"), F.col("school_ncaa").alias("_k1"), *STAT_COLUMNS)
    theirs = per_school.select(F.col("season").alias("_s2"), F.col("school_ncaa").alias("_k2"),
                               *[F.col(c).alias(f"opp_{c}") for c in STAT_COLUMNS])
    base = outcomes.filter(F.col("season") >= min_season)
    joined = (base.join(mine, (base.season == mine._s1) & (base.school_ncaa == mine._k1), "left")
              .join(theirs, (base.season == theirs._s2) & (base.opponent_school_ncaa == theirs._k2), "left"))
    diffs = [(F.col(f"opp_{c}") - F.col(c)).alias(d) for c, d in zip(STAT_COLUMNS, DIFF_NAMES)]
    return joined.select("game_id", "season", "label", "seed", "school_ncaa", *STAT_COLUMNS,
                         "opponent_seed", "opponent_school_ncaa", *[f"opp_{c}" for c in STAT_COLUMNS], *diffs)


def penalty_success_rate(events: DataFrame, players: DataFrame, min_attempts: int = 5) -> DataFrame:
    """Penalty attempts, goals and success rate per player with at least ``min_attempts`` attempts."""
    pens = (events.filter((F.col("eventName") == "Free Kick") & (F.col("subEventName") == "Penalty"))
            .select("playerId", contains_id(F.col("tags"), GOAL_TAG).alias("goal")))
    per_player = (pens.groupBy("playerId")
                  .agg(F.count(F.lit(1)).alias("numPKAtt"), F.count_if("goal").alias("numPKGoals"))
                  .filter(F.col("numPKAtt") >= min_attempts))
    names = players.select(F.col("wyId").alias("playerId"),
                           F.concat(F.col("firstName"), F.lit(" "), F.col("lastName")).alias("playerName"))
    return (per_player.join(names, "playerId", "left")
            .select("playerId", "playerName", "numPKAtt", "numPKGoals",
                    (F.col("numPKGoals") / F.col("numPKAtt")).alias("PKSuccessRate"))
            .orderBy(F.desc("PKSuccessRate"), F.desc("numPKAtt"), F.asc("playerId")))


def shot_distance(x: Column, y: Column) -> Column:
    """Distance in metres from the event start to the goal centre."""
    return F.sqrt(F.pow((F.lit(100.0) - x) * PITCH_X, 2) + F.pow((F.lit(GOAL_Y) - y) * PITCH_Y, 2))


def shot_angle(x: Column, y: Column) -> Column:
    """Angle in degrees (0 to 180) between the directions from the shot to the two goal posts."""
    px, py = x * PITCH_X, y * PITCH_Y
    gx = 100.0 * PITCH_X
    ux, uy = F.lit(gx) - px, F.lit(GOAL_Y * PITCH_Y - HALF_GOAL) - py
    vx, vy = F.lit(gx) - px, F.lit(GOAL_Y * PITCH_Y + HALF_GOAL) - py
    return F.degrees(F.atan2(F.abs(ux * vy - uy * vx), ux * vx + uy * vy))


def is_shot() -> Column:
    return ((F.col("eventName") == "Shot")
            | ((F.col("eventName") == "Free Kick") & F.col("subEventName").isin("Free kick shot", "Penalty")))


def shot_features(events: DataFrame) -> DataFrame:
    """Per shot: goal flag, and distance and angle to goal from the first position (NULL without one)."""
    start = first_element(F.col("positions"))
    return (events.filter(is_shot())
            .select("id", "matchId", "playerId", F.col("subEventName").alias("shotType"),
                    contains_id(F.col("tags"), GOAL_TAG).alias("isGoal"),
                    start.alias("_p"))
            .select("id", "matchId", "playerId", "shotType", "isGoal",
                    shot_distance(F.col("_p.x").cast("double"), F.col("_p.y").cast("double")).alias("shotDistance"),
                    shot_angle(F.col("_p.x").cast("double"), F.col("_p.y").cast("double")).alias("shotAngle")))


def goal_rate_by_distance(shots: DataFrame, max_distance: float = 50.0) -> DataFrame:
    """Shots, goals and goal share per whole-metre distance (the bound applies before rounding)."""
    return (shots.filter(F.col("shotDistance") <= max_distance)
            .groupBy(F.round("shotDistance", 0).cast("double").alias("ShotDistRound0"))
            .agg(F.count(F.lit(1)).alias("numShots"), F.count_if("isGoal").alias("numGoals"))
            .withColumn("goalPct", F.col("numGoals") / F.col("numShots"))
            .orderBy("ShotDistRound0"))


def register_sql_functions(spark) -> None:
    """Register the shot geometry as SQL functions (``shot_distance(x, y)``, ``shot_angle(x, y)``) for SQL
    users; their bodies are SQL expressions, so they run in the JVM like built-ins."""
    gx, gy = 100.0 * PITCH_X, GOAL_Y * PITCH_Y
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION shot_distance(x DOUBLE, y DOUBLE) RETURNS DOUBLE
                  RETURN sqrt(pow((100 - x) * {PITCH_X}, 2) + pow(({GOAL_Y} - y) * {PITCH_Y}, 2))""")
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION shot_angle(x DOUBLE, y DOUBLE) RETURNS DOUBLE
                  RETURN degrees(atan2(abs(({gx} - x * {PITCH_X}) * ({gy + HALF_GOAL} - y * {PITCH_Y})
                                           - ({gy - HALF_GOAL} - y * {PITCH_Y}) * ({gx} - x * {PITCH_X})),
                                       ({gx} - x * {PITCH_X}) * ({gx} - x * {PITCH_X})
                                       + ({gy - HALF_GOAL} - y * {PITCH_Y}) * ({gy + HALF_GOAL} - y * {PITCH_Y})))""")


def player_expected_goals(shots: DataFrame, players: DataFrame) -> DataFrame:
    """Per player: shots, goals, the sum of ``xg`` and how far the goals exceed it. Unknown players have no name."""
    totals = shots.groupBy("playerId").agg(F.count("*").alias("shots"), F.count_if("isGoal").alias("goals"),
                                           F.sum("xg").alias("expected_goals"))
    names = players.select(F.col("wyId").alias("playerId"), F.concat("firstName", F.lit(" "), "lastName").alias("playerName"))
    return totals.join(names, "playerId", "left").select(
        "playerId", "playerName", "shots", "goals", "expected_goals",
        (F.col("goals") - F.col("expected_goals")).alias("goals_above_expected"))
