"""The twelve analytical views over stored matches.

Each view groups by team, division or season name. All but avg_goals_per_team
read one row per team and match (the away row of a self-match is dropped).
Aggregates are hash aggregates with a partial step before the shuffle, so a
team or division holding a large share of all rows is pre-aggregated per task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ordering import competition_rank
from touchline.functions.ratios import rounded_ratio, sql_rounded_ratio
from touchline.operators.matches import STORED_MATCHES_CTES, TEAM_MATCHES_CTES, one_side

# Thresholds of the per-team views.
SUFFICIENT_MATCHES = 100
TIER_MIN_MATCHES = 10
HIGH_TIER_RATIO = 0.5
MID_TIER_RATIO = 0.3

VIEW_NAMES = {
    "avg_goals_per_team": "avg_goals_per_team",
    "win_ratio_per_team": "win_ratio_per_team",
    "division_stats": "division_stats",
    "v_team_elo_trend": "team_elo_trend",
    "v_team_shooting_efficiency": "team_shooting_efficiency",
    "v_team_aggressiveness": "team_aggressiveness",
    "v_team_scoring_efficiency": "team_scoring_efficiency",
    "v_team_goal_difference": "team_goal_difference",
    "v_team_season_ranking": "team_season_ranking",
    "v_team_running_totals": "team_running_totals",
    "v_team_mom_goals": "team_mom_goals",
    "v_team_performance_tier": "team_performance_tier",
}


def _sum0(col) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def avg_goals_per_team(team_rows: DataFrame) -> DataFrame:
    """Matches and mean goals for, against and in total; both rows of a self-match count."""
    return team_rows.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.avg("goals_for").alias("avg_goals_scored"),
        F.avg("goals_against").alias("avg_goals_conceded"),
        F.avg(F.col("goals_for") + F.col("goals_against")).alias("avg_total_goals"))


def win_ratio_per_team(team_rows: DataFrame) -> DataFrame:
    """Share of matches won, from the recorded result."""
    return one_side(team_rows).groupBy("team_name").agg(
        (F.count_if("won") / F.count(F.lit(1))).alias("win_ratio"))


def division_stats(stored: DataFrame) -> DataFrame:
    """Matches and mean total goals per division code."""
    return stored.groupBy("division_name").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.avg(F.col("ft_home_goals") + F.col("ft_away_goals")).alias("avg_goals_per_match"))


def team_elo_trend(team_rows: DataFrame) -> DataFrame:
    """Mean own rating per team and calendar month, exactly rounded to 2 decimals."""
    rated = one_side(team_rows).filter(F.col("elo").isNotNull())
    grouped = rated.groupBy("team_name", F.trunc("match_date", "month").alias("month")).agg(
        F.sum((F.col("elo") * 100).cast("long")).alias("hundredths"), F.count(F.lit(1)).alias("n"))
    return grouped.select("team_name", "month",
                          rounded_ratio(F.col("hundredths"), F.col("n") * 100, 2).alias("avg_elo"))


def team_shooting_efficiency(team_rows: DataFrame) -> DataFrame:
    """Shot totals and on-target share over matches with shots and target both recorded."""
    covered = F.col("shots").isNotNull() & F.col("target").isNotNull()
    g = one_side(team_rows).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        _sum0("shots").alias("total_shots"),
        _sum0("target").alias("total_on_target"),
        F.count_if(covered).alias("matches_with_shot_data"),
        F.sum(F.when(covered, F.col("target"))).alias("cov_target"),
        F.sum(F.when(covered, F.col("shots"))).alias("cov_shots"))
    return g.select(
        "team_name", "matches_played", "total_shots", "total_on_target", "matches_with_shot_data",
        rounded_ratio(F.col("cov_target"), F.col("cov_shots"), 3).alias("shooting_accuracy"),
        (F.col("matches_with_shot_data") >= SUFFICIENT_MATCHES).alias("sufficient_data"))


def team_aggressiveness(team_rows: DataFrame) -> DataFrame:
    """(0.5 yellows + reds + 0.1 fouls) per match over matches with all three recorded."""
    covered = F.col("fouls").isNotNull() & F.col("yellow").isNotNull() & F.col("red").isNotNull()
    # 10 * score = 5 yellows + 10 reds + fouls, an integer.
    tenths = F.col("yellow") * 5 + F.col("red") * 10 + F.col("fouls")
    g = one_side(team_rows).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        _sum0("fouls").alias("total_fouls"),
        _sum0("yellow").alias("total_yellow"),
        _sum0("red").alias("total_red"),
        F.count_if(covered).alias("matches_with_card_data"),
        F.sum(F.when(covered, tenths)).alias("cov_tenths"))
    return g.select(
        "team_name", "matches_played", "total_fouls", "total_yellow", "total_red", "matches_with_card_data",
        rounded_ratio(F.col("cov_tenths"), F.col("matches_with_card_data") * 10, 2).alias("aggressiveness_score"),
        (F.col("matches_with_card_data") >= SUFFICIENT_MATCHES).alias("sufficient_data"))


def team_scoring_efficiency(team_rows: DataFrame) -> DataFrame:
    """Goals per shot and per shot on target, each over matches with its denominator recorded."""
    has_shots, has_target = F.col("shots").isNotNull(), F.col("target").isNotNull()
    g = one_side(team_rows).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        _sum0("goals_for").alias("total_goals"),
        _sum0("shots").alias("total_shots"),
        _sum0("target").alias("total_on_target"),
        F.count_if(has_shots).alias("matches_with_shot_data"),
        F.sum(F.when(has_shots, F.col("goals_for"))).alias("goals_with_shots"),
        F.sum(F.when(has_target, F.col("goals_for"))).alias("goals_with_target"),
        F.sum(F.when(has_target, F.col("target"))).alias("target_sum"),
        F.sum(F.when(has_shots, F.col("shots"))).alias("shots_sum"))
    return g.select(
        "team_name", "matches_played", "total_goals", "total_shots", "total_on_target", "matches_with_shot_data",
        rounded_ratio(F.col("goals_with_shots"), F.col("shots_sum"), 3).alias("goals_per_shot"),
        rounded_ratio(F.col("goals_with_target"), F.col("target_sum"), 3).alias("goals_per_on_target"),
        (F.col("matches_with_shot_data") >= SUFFICIENT_MATCHES).alias("sufficient_data"))


def team_goal_difference(stored: DataFrame) -> DataFrame:
    """Summed home-minus-away goals per ordered (home, away) pair."""
    return stored.groupBy("home_team", "away_team").agg(
        F.sum(F.col("ft_home_goals") - F.col("ft_away_goals")).cast("long").alias("goal_difference"))


def season_totals(team_rows: DataFrame) -> DataFrame:
    """Wins and goals per season, division and team."""
    return one_side(team_rows).groupBy("season", "division_name", "team_name").agg(
        F.count_if("won").alias("total_wins"), _sum0("goals_for").alias("total_goals"))


def ranked_season_totals(totals: DataFrame) -> DataFrame:
    """Season totals with the rank of each team's wins and goals within season and division.

    Ranks are computed over the distinct totals, not over all teams of a division. The totals are read three times.
    """
    division = ["season", "division_name"]
    ranked = competition_rank(competition_rank(totals, division, ["total_wins"], "win_rank"),
                              division, ["total_goals"], "goal_rank")
    return ranked.select("season", "division_name", "team_name", "total_wins", "win_rank", "total_goals", "goal_rank")


def team_season_ranking(team_rows: DataFrame) -> DataFrame:
    """Wins and goals per season, division and team, each ranked within season and division."""
    return ranked_season_totals(season_totals(team_rows))


def team_running_totals(team_rows: DataFrame) -> DataFrame:
    """Per team and match: points and goals with running sums through the season.

    A team's rows within a season are ordered by date, then by source position.
    Days are summed first and accumulated over the team's days, which the calendar
    bounds; within a day the team's matches are accumulated on their own.
    """
    rows = one_side(team_rows).select(
        "season", F.col("match_date").alias("full_date"), "team_name", "src_pos",
        F.col("points").alias("points_earned"), F.col("goals_for").alias("goals_scored"))
    day = ["season", "team_name", "full_date"]
    earlier_days = Window.partitionBy("season", "team_name").orderBy("full_date").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (rows.groupBy(*day).agg(F.sum("points_earned").alias("p"), F.sum("goals_scored").alias("g"))
              .select(*day, *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in "pg"]))
    so_far = Window.partitionBy(*day).orderBy("src_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (rows.withColumns({"p": F.sum("points_earned").over(so_far), "g": F.sum("goals_scored").over(so_far)})
              .join(before, day)
              .withColumns({"cumulative_points": F.col("p") + F.col("p_before"),
                            "cumulative_goals": F.col("g") + F.col("g_before")}))
    return summed.select("season", "full_date", "team_name", "points_earned", "goals_scored",
                         "cumulative_points", "cumulative_goals")


def team_mom_goals(team_rows: DataFrame) -> DataFrame:
    """Goals per team, season and month, with the directly preceding month's goals."""
    g = one_side(team_rows).groupBy(
        "team_name", "season", F.year("match_date").alias("year"), F.month("match_date").alias("month")
    ).agg(_sum0("goals_for").alias("goals_scored"))
    w = Window.partitionBy("team_name").orderBy("year", "month", "season")
    month_index = F.col("year") * 12 + F.col("month")
    prev = F.when(F.lag(month_index).over(w) == month_index - 1, F.lag("goals_scored").over(w))
    return (g.withColumn("prev_month_goals", prev)
            .withColumn("mom_diff", F.col("goals_scored") - F.col("prev_month_goals")))


def performance_tier(win_ratio: F.Column, matches: F.Column) -> F.Column:
    return (F.when(matches < TIER_MIN_MATCHES, "Insufficient Data")
            .when(win_ratio >= HIGH_TIER_RATIO, "High")
            .when(win_ratio >= MID_TIER_RATIO, "Mid")
            .otherwise("Low"))


def team_performance_tier(team_rows: DataFrame) -> DataFrame:
    """Win ratio and tier: Insufficient Data under 10 matches, else High, Mid or Low."""
    g = one_side(team_rows).groupBy("team_name").agg(
        F.count(F.lit(1)).alias("n"), (F.count_if("won") / F.count(F.lit(1))).alias("win_ratio"))
    return g.select("team_name", "win_ratio",
                    performance_tier(F.col("win_ratio"), F.col("n")).alias("performance_tier"))


def all_views(stored: DataFrame, team_rows: DataFrame) -> dict[str, DataFrame]:
    """The twelve views by their SQL names; the session analyses them side by side, which saves most of the time."""
    definitions = {
        "avg_goals_per_team": (avg_goals_per_team, team_rows),
        "win_ratio_per_team": (win_ratio_per_team, team_rows),
        "division_stats": (division_stats, stored),
        "v_team_elo_trend": (team_elo_trend, team_rows),
        "v_team_shooting_efficiency": (team_shooting_efficiency, team_rows),
        "v_team_aggressiveness": (team_aggressiveness, team_rows),
        "v_team_scoring_efficiency": (team_scoring_efficiency, team_rows),
        "v_team_goal_difference": (team_goal_difference, stored),
        "v_team_season_ranking": (team_season_ranking, team_rows),
        "v_team_running_totals": (team_running_totals, team_rows),
        "v_team_mom_goals": (team_mom_goals, team_rows),
        "v_team_performance_tier": (team_performance_tier, team_rows),
    }
    with ThreadPoolExecutor(len(definitions)) as pool:
        built = {name: pool.submit(view, rows) for name, (view, rows) in definitions.items()}
        return {name: view.result() for name, view in built.items()}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for each view, over the feed tables.

def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


AVG_GOALS_PER_TEAM_BODY = """SELECT team_name, count(*) AS matches_played,
  avg(goals_for) AS avg_goals_scored, avg(goals_against) AS avg_goals_conceded,
  avg(goals_for + goals_against) AS avg_total_goals
FROM team_matches GROUP BY team_name"""
AVG_GOALS_PER_TEAM_SQL = _with(TEAM_MATCHES_CTES, AVG_GOALS_PER_TEAM_BODY)

WIN_RATIO_PER_TEAM_BODY = """SELECT team_name,
  count(*) FILTER (WHERE won) / count(*) AS win_ratio
FROM one_side GROUP BY team_name"""
WIN_RATIO_PER_TEAM_SQL = _with(TEAM_MATCHES_CTES, WIN_RATIO_PER_TEAM_BODY)

DIVISION_STATS_BODY = """SELECT division_name, count(*) AS total_matches,
  avg(ft_home_goals + ft_away_goals) AS avg_goals_per_match
FROM stored GROUP BY division_name"""
DIVISION_STATS_SQL = _with(STORED_MATCHES_CTES, DIVISION_STATS_BODY)

TEAM_ELO_TREND_BODY = f"""SELECT team_name, month,
  {sql_rounded_ratio("h", "n * 100", 2)} AS avg_elo
FROM (SELECT team_name, CAST(date_trunc('month', match_date) AS DATE) AS month,
        sum(CAST(elo * 100 AS BIGINT)) AS h, count(*) AS n
      FROM one_side WHERE elo IS NOT NULL GROUP BY 1, 2)"""
TEAM_ELO_TREND_SQL = _with(TEAM_MATCHES_CTES, TEAM_ELO_TREND_BODY)

TEAM_SHOOTING_EFFICIENCY_BODY = f"""SELECT team_name, matches_played,
  total_shots, total_on_target, matches_with_shot_data,
  {sql_rounded_ratio("ct", "cs", 3)} AS shooting_accuracy,
  matches_with_shot_data >= {SUFFICIENT_MATCHES} AS sufficient_data
FROM (SELECT team_name, count(*) AS matches_played,
        CAST(coalesce(sum(shots), 0) AS BIGINT) AS total_shots, CAST(coalesce(sum(target), 0) AS BIGINT) AS total_on_target,
        count(*) FILTER (WHERE shots IS NOT NULL AND target IS NOT NULL) AS matches_with_shot_data,
        sum(target) FILTER (WHERE shots IS NOT NULL AND target IS NOT NULL) AS ct,
        sum(shots) FILTER (WHERE shots IS NOT NULL AND target IS NOT NULL) AS cs
      FROM one_side GROUP BY team_name)"""
TEAM_SHOOTING_EFFICIENCY_SQL = _with(TEAM_MATCHES_CTES, TEAM_SHOOTING_EFFICIENCY_BODY)

TEAM_AGGRESSIVENESS_BODY = f"""SELECT team_name, matches_played,
  total_fouls, total_yellow, total_red, matches_with_card_data,
  {sql_rounded_ratio("tenths", "matches_with_card_data * 10", 2)} AS aggressiveness_score,
  matches_with_card_data >= {SUFFICIENT_MATCHES} AS sufficient_data
FROM (SELECT team_name, count(*) AS matches_played,
        CAST(coalesce(sum(fouls), 0) AS BIGINT) AS total_fouls, CAST(coalesce(sum(yellow), 0) AS BIGINT) AS total_yellow,
        CAST(coalesce(sum(red), 0) AS BIGINT) AS total_red,
        count(*) FILTER (WHERE fouls IS NOT NULL AND yellow IS NOT NULL AND red IS NOT NULL)
          AS matches_with_card_data,
        sum(5 * yellow + 10 * red + fouls)
          FILTER (WHERE fouls IS NOT NULL AND yellow IS NOT NULL AND red IS NOT NULL) AS tenths
      FROM one_side GROUP BY team_name)"""
TEAM_AGGRESSIVENESS_SQL = _with(TEAM_MATCHES_CTES, TEAM_AGGRESSIVENESS_BODY)

TEAM_SCORING_EFFICIENCY_BODY = f"""SELECT team_name, matches_played,
  total_goals, total_shots, total_on_target, matches_with_shot_data,
  {sql_rounded_ratio("gs", "ss", 3)} AS goals_per_shot,
  {sql_rounded_ratio("gt", "tt", 3)} AS goals_per_on_target,
  matches_with_shot_data >= {SUFFICIENT_MATCHES} AS sufficient_data
FROM (SELECT team_name, count(*) AS matches_played, CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS total_goals,
        CAST(coalesce(sum(shots), 0) AS BIGINT) AS total_shots, CAST(coalesce(sum(target), 0) AS BIGINT) AS total_on_target,
        count(*) FILTER (WHERE shots IS NOT NULL) AS matches_with_shot_data,
        sum(goals_for) FILTER (WHERE shots IS NOT NULL) AS gs,
        sum(shots) FILTER (WHERE shots IS NOT NULL) AS ss,
        sum(goals_for) FILTER (WHERE target IS NOT NULL) AS gt,
        sum(target) FILTER (WHERE target IS NOT NULL) AS tt
      FROM one_side GROUP BY team_name)"""
TEAM_SCORING_EFFICIENCY_SQL = _with(TEAM_MATCHES_CTES, TEAM_SCORING_EFFICIENCY_BODY)

TEAM_GOAL_DIFFERENCE_BODY = """SELECT home_team, away_team,
  CAST(sum(ft_home_goals - ft_away_goals) AS BIGINT) AS goal_difference
FROM stored GROUP BY home_team, away_team"""
TEAM_GOAL_DIFFERENCE_SQL = _with(STORED_MATCHES_CTES, TEAM_GOAL_DIFFERENCE_BODY)

TEAM_SEASON_RANKING_BODY = """SELECT season, division_name, team_name,
  total_wins, CAST(rank() OVER (PARTITION BY season, division_name ORDER BY total_wins DESC) AS INTEGER) AS win_rank,
  total_goals, CAST(rank() OVER (PARTITION BY season, division_name ORDER BY total_goals DESC) AS INTEGER) AS goal_rank
FROM (SELECT season, division_name, team_name, count(*) FILTER (WHERE won) AS total_wins,
        CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS total_goals
      FROM one_side GROUP BY 1, 2, 3)"""
TEAM_SEASON_RANKING_SQL = _with(TEAM_MATCHES_CTES, TEAM_SEASON_RANKING_BODY)

TEAM_RUNNING_TOTALS_BODY = """SELECT season, match_date AS full_date, team_name,
  points AS points_earned, goals_for AS goals_scored,
  CAST(sum(points) OVER w AS BIGINT) AS cumulative_points, CAST(sum(goals_for) OVER w AS BIGINT) AS cumulative_goals
FROM one_side
WINDOW w AS (PARTITION BY season, team_name ORDER BY match_date, src_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
TEAM_RUNNING_TOTALS_SQL = _with(TEAM_MATCHES_CTES, TEAM_RUNNING_TOTALS_BODY)

TEAM_MOM_GOALS_BODY = """SELECT team_name, season, year, month, goals_scored,
  CASE WHEN lag(year * 12 + month) OVER w = year * 12 + month - 1 THEN lag(goals_scored) OVER w END
    AS prev_month_goals,
  goals_scored - CASE WHEN lag(year * 12 + month) OVER w = year * 12 + month - 1
                      THEN lag(goals_scored) OVER w END AS mom_diff
FROM (SELECT team_name, season, CAST(year(match_date) AS INTEGER) AS year,
        CAST(month(match_date) AS INTEGER) AS month, CAST(sum(goals_for) AS BIGINT) AS goals_scored
      FROM one_side GROUP BY 1, 2, 3, 4)
WINDOW w AS (PARTITION BY team_name ORDER BY year, month, season)"""
TEAM_MOM_GOALS_SQL = _with(TEAM_MATCHES_CTES, TEAM_MOM_GOALS_BODY)

TEAM_PERFORMANCE_TIER_BODY = f"""SELECT team_name, win_ratio,
  CASE WHEN n < {TIER_MIN_MATCHES} THEN 'Insufficient Data' WHEN win_ratio >= {HIGH_TIER_RATIO} THEN 'High'
       WHEN win_ratio >= {MID_TIER_RATIO} THEN 'Mid' ELSE 'Low' END AS performance_tier
FROM (SELECT team_name, count(*) AS n, count(*) FILTER (WHERE won) / count(*) AS win_ratio
      FROM one_side GROUP BY team_name)"""
TEAM_PERFORMANCE_TIER_SQL = _with(TEAM_MATCHES_CTES, TEAM_PERFORMANCE_TIER_BODY)
