"""League and team reports built on stored matches and team rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ordering import competition_rank, running_sums
from touchline.functions.ratios import rounded_ratio, sql_rounded_ratio
from touchline.operators import views as _v
from touchline.operators.matches import STORED_MATCHES_CTES, TEAM_MATCHES_CTES, one_side
from touchline.operators.views import performance_tier

# Default leaderboard length.
TOP_N = 20


STANDING_KEY = ["season", "division_name", "team_name"]


def standing_totals(team_rows: DataFrame) -> DataFrame:
    """Per season, division and team: matches, wins, draws, goals and points. Totals of separate matches add up."""
    return one_side(team_rows).groupBy(*STANDING_KEY).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if("won").alias("won"),
        F.count_if(F.col("points") == 1).alias("drawn"),  # one point only for a draw
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.sum("points").cast("long").alias("points"))


def ranked_standings(totals: DataFrame) -> DataFrame:
    """League tables from totals; position ranks points, goal difference, goals for."""
    table = totals.select(
        *STANDING_KEY, "played", "won", "drawn",
        (F.col("played") - F.col("won") - F.col("drawn")).alias("lost"),
        "goals_for", "goals_against", (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        "points")
    ranked = competition_rank(table, ["season", "division_name"], ["points", "goal_difference", "goals_for"], "position")
    return ranked.select(*table.columns, "position")


def season_standings(team_rows: DataFrame) -> DataFrame:
    """League table per season and division."""
    return ranked_standings(standing_totals(team_rows))


def head_to_head_records(stored: DataFrame) -> DataFrame:
    """Per unordered pair (team_a sorts first): meetings, wins of each, draws, goals of each."""
    meetings = stored.filter(F.col("home_team") != F.col("away_team"))
    a_home = F.col("home_team") < F.col("away_team")
    team_a = F.least("home_team", "away_team")
    team_b = F.greatest("home_team", "away_team")
    res = F.col("ft_result")
    a_won = ((res == "H") & a_home) | ((res == "A") & ~a_home)
    b_won = ((res == "H") & ~a_home) | ((res == "A") & a_home)
    return meetings.groupBy(team_a.alias("team_a"), team_b.alias("team_b")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(a_won).alias("team_a_wins"),
        F.count_if(b_won).alias("team_b_wins"),
        F.count_if(res == "D").alias("draws"),
        F.sum(F.when(a_home, F.col("ft_home_goals")).otherwise(F.col("ft_away_goals"))).cast("long")
        .alias("team_a_goals"),
        F.sum(F.when(a_home, F.col("ft_away_goals")).otherwise(F.col("ft_home_goals"))).cast("long")
        .alias("team_b_goals"))


def division_season_summary(stored: DataFrame) -> DataFrame:
    """Per season and division: matches, distinct teams, goals and the H/D/A split."""
    res = F.col("ft_result")
    per_match = stored.groupBy("season", "division_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("ft_home_goals") + F.col("ft_away_goals")).cast("long").alias("goals"),
        F.count_if(res == "H").alias("home_wins"),
        F.count_if(res == "D").alias("draws"),
        F.count_if(res == "A").alias("away_wins"))
    names = stored.select("season", "division_name",
                          F.explode(F.array("home_team", "away_team")).alias("team_name"))
    teams = names.distinct().groupBy("season", "division_name").agg(F.count(F.lit(1)).alias("teams"))
    return per_match.join(teams, ["season", "division_name"]).select(
        "season", "division_name", "matches", "teams", "goals",
        (F.col("goals") / F.col("matches")).alias("avg_goals_per_match"),
        "home_wins", "draws", "away_wins")


def coverage_by_season(stored: DataFrame) -> DataFrame:
    """Per season and division: percent of matches with each home-side measure recorded."""
    def pct(col: str) -> F.Column:
        return F.count_if(F.col(col).isNotNull()) * 100.0 / F.count(F.lit(1))
    return stored.groupBy("season", "division_name").agg(
        F.count(F.lit(1)).alias("matches"),
        pct("home_shots").alias("shots_pct"), pct("home_fouls").alias("fouls_pct"),
        pct("home_yellow").alias("cards_pct"), pct("home_elo").alias("elo_pct"),
        pct("ht_home_goals").alias("halftime_pct"))


def team_win_streaks(team_rows: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team, with its first and last match dates.

    Gaps and islands: along a team's matches (date, then source position), the
    number of non-wins so far is constant within a run of wins, so it names the
    run. That count is a skew-safe running sum; runs and the best run per team
    are hash aggregates with partial steps.
    """
    rows = one_side(team_rows).select("team_name", "match_date", "src_pos", "won")
    marked = running_sums(rows, ["team_name"], ["match_date", "src_pos"],
                          {"run_id": F.when(F.col("won"), 0).otherwise(1)})
    runs = (marked.filter("won").groupBy("team_name", "run_id").agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("match_date", "src_pos")).alias("first"),
        F.max(F.struct("match_date", "src_pos")).alias("last")))
    best = runs.groupBy("team_name").agg(
        F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("first"), F.col("last"))).alias("b"))
    totals = rows.groupBy("team_name").agg(F.count(F.lit(1)).alias("matches"))
    return totals.join(best, "team_name", "left").select(
        "team_name", "matches",
        F.coalesce(-F.col("b.neg_length"), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.col("b.first.match_date").alias("streak_start"),
        F.col("b.last.match_date").alias("streak_end"))


def team_profile(team_rows: DataFrame) -> DataFrame:
    """One row per team with volume, goals, win ratio, tier, accuracy, discipline, finishing.

    All measures come from one aggregation over the team rows instead of joining
    six per-team views: each measure is a conditional aggregate over the rows
    its own view would read.
    """
    os_ = F.col("is_home") | ~F.col("is_self_match")
    shot_cov = os_ & F.col("shots").isNotNull() & F.col("target").isNotNull()
    card_cov = os_ & F.col("fouls").isNotNull() & F.col("yellow").isNotNull() & F.col("red").isNotNull()
    has_shots = os_ & F.col("shots").isNotNull()
    tenths = F.col("yellow") * 5 + F.col("red") * 10 + F.col("fouls")
    g = team_rows.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.avg("goals_for").alias("avg_goals_scored"),
        F.count_if(os_).alias("n"),
        F.count_if(os_ & F.col("won")).alias("wins"),
        F.sum(F.when(shot_cov, F.col("target"))).alias("cov_target"),
        F.sum(F.when(shot_cov, F.col("shots"))).alias("cov_shots"),
        F.count_if(card_cov).alias("card_n"),
        F.sum(F.when(card_cov, tenths)).alias("cov_tenths"),
        F.sum(F.when(has_shots, F.col("goals_for"))).alias("goals_with_shots"),
        F.sum(F.when(has_shots, F.col("shots"))).alias("shots_sum"),
        F.min("match_date").alias("first_match"),
        F.max("match_date").alias("last_match"),
        F.count_distinct("season").alias("seasons"))
    ratio = F.col("wins") / F.col("n")
    return g.filter(F.col("n") > 0).select(
        "team_name", "matches_played", "avg_goals_scored", ratio.alias("win_ratio"),
        performance_tier(ratio, F.col("n")).alias("performance_tier"),
        rounded_ratio(F.col("cov_target"), F.col("cov_shots"), 3).alias("shooting_accuracy"),
        rounded_ratio(F.col("cov_tenths"), F.col("card_n") * 10, 2).alias("aggressiveness_score"),
        rounded_ratio(F.col("goals_with_shots"), F.col("shots_sum"), 3).alias("goals_per_shot"),
        "first_match", "last_match", "seasons")


def league_kpis(stored: DataFrame) -> DataFrame:
    """One row: matches, distinct teams, distinct divisions, mean goals per match.

    One aggregate over the two team sides of every match: the home side counts
    the match and its goals, both sides count towards distinct teams.
    """
    sides = stored.select("division_name", (F.col("ft_home_goals") + F.col("ft_away_goals")).alias("goals"),
                          F.posexplode(F.array("home_team", "away_team")).alias("side", "team_name"))
    home = F.col("side") == 0
    return sides.agg(
        F.count_if(home).alias("matches"),
        F.count_distinct("team_name").alias("teams"),
        F.count_distinct("division_name").alias("divisions"),
        (F.sum(F.when(home, F.col("goals"))) / F.count_if(home)).alias("avg_goals_per_match"))


#: Levels of the key figures: the columns that each groups by, and its bits in grouping_id(season, country_code, division_name).
KPI_LEVELS = {"all": 0b111, "season": 0b011, "country": 0b101, "division": 0b100, "season_country": 0b001, "season_division": 0b000}


def kpi_cube(stored: DataFrame, league_register: DataFrame) -> DataFrame:
    """Matches, distinct teams and divisions, and mean goals per match at every level of KPI_LEVELS, in one pass.

    A division belongs to one country, so the division levels group by the country too and show it.
    Matches are first summed by season, division and team, so only these few rows are multiplied by the levels.
    """
    countries = F.broadcast(league_register.select("division_name", "country_code"))  # fixed size
    sides = stored.select("season", "division_name", (F.col("ft_home_goals") + F.col("ft_away_goals")).alias("goals"),
                          F.posexplode(F.array("home_team", "away_team")).alias("side", "team_name"))
    home = F.col("side") == 0
    teams = (sides.groupBy("season", "division_name", "team_name")
             .agg(F.count_if(home).alias("n"), F.coalesce(F.sum(F.when(home, F.col("goals"))), F.lit(0)).alias("goals"))
             .join(countries, "division_name", "left").withColumn("code", F.col("division_name")))
    season, country, division = (F.col(c) for c in ("season", "country_code", "division_name"))
    sets = [[], [season], [country], [country, division], [season, country], [season, country, division]]
    level = F.create_map(*[F.lit(x) for name, bits in KPI_LEVELS.items() for x in (bits, name)])
    cube = teams.groupingSets(sets, season, country, division).agg(
        F.grouping_id().cast("int").alias("bits"), F.sum("n").alias("matches"), F.count_distinct("team_name").alias("teams"),
        F.count_distinct("code").alias("divisions"), F.sum("goals").alias("goals"))
    return cube.where("matches > 0").select(
        level[F.col("bits")].alias("level"), "season", "country_code", "division_name", "matches", "teams", "divisions",
        (F.col("goals") / F.col("matches")).alias("avg_goals_per_match"))


def division_share(division_stats: DataFrame) -> DataFrame:
    """Division statistics with each division's share of all matches.

    One row per division code, a fixed set, so the grand total is a window over
    a small frame.
    """
    total = F.sum("total_matches").over(Window.partitionBy())
    return division_stats.withColumn("match_share", F.col("total_matches") / total)


def tier_breakdown(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy("performance_tier").agg(F.count(F.lit(1)).alias("teams"))


def team_season_slice(ranking: DataFrame, teams: list[str], seasons: list[str]) -> DataFrame:
    """Season ranking rows of chosen teams and seasons; ranks come from the full ranking.

    The season filter is pushed below the rank window (season is a partition
    column of it); the team filter stays above, so ranks count every team.
    """
    return ranking.filter(F.col("team_name").isin(*teams) & F.col("season").isin(*seasons))


def top_n(df: DataFrame, order: list[F.Column], n: int = TOP_N) -> DataFrame:
    """First n rows by `order`: a per-task top-n, then a merge of those."""
    return df.orderBy(*order).limit(n)


def top_aggressive(aggressiveness: DataFrame, n: int = TOP_N, sufficient_only: bool = True) -> DataFrame:
    rows = aggressiveness.filter(F.col("aggressiveness_score").isNotNull())
    if sufficient_only:
        rows = rows.filter("sufficient_data")
    return top_n(rows, [F.desc("aggressiveness_score"), F.asc("team_name")], n)


def top_elo(elo_trend: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_n(elo_trend, [F.desc("avg_elo"), F.asc("team_name"), F.asc("month")], n)


def top_finishers(scoring: DataFrame, n: int = TOP_N, sufficient_only: bool = True) -> DataFrame:
    rows = scoring.filter(F.col("goals_per_shot").isNotNull())
    if sufficient_only:
        rows = rows.filter("sufficient_data")
    return top_n(rows, [F.desc("goals_per_shot"), F.asc("team_name")], n)


def top_shooting(shooting: DataFrame, n: int = TOP_N, sufficient_only: bool = True) -> DataFrame:
    rows = shooting.filter("sufficient_data") if sufficient_only else shooting
    return top_n(rows, [F.desc("total_shots"), F.asc("team_name")], n)


def top_win_ratio(win_ratio: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_n(win_ratio.filter(F.col("win_ratio").isNotNull()),
                 [F.desc("win_ratio"), F.asc("team_name")], n)


def top_rivalries(goal_difference: DataFrame, n: int = TOP_N) -> DataFrame:
    return top_n(goal_difference, [F.desc(F.abs("goal_difference")), F.asc("home_team"), F.asc("away_team")], n)



def team_home_away_split(team_rows: DataFrame) -> DataFrame:
    """Per team: home and away records side by side, to measure home advantage.

    Self-matches are left out: they have no away side of their own.
    """
    rows = team_rows.filter(~F.col("is_self_match"))

    def record(side: F.Column, prefix: str) -> list[F.Column]:
        return [F.count_if(side).alias(f"{prefix}_played"),
                F.count_if(side & F.col("won")).alias(f"{prefix}_won"),
                F.count_if(side & (F.col("points") == 1)).alias(f"{prefix}_drawn"),
                F.coalesce(F.sum(F.when(side, F.col("goals_for"))), F.lit(0)).cast("long").alias(f"{prefix}_goals_for"),
                F.coalesce(F.sum(F.when(side, F.col("goals_against"))), F.lit(0)).cast("long")
                .alias(f"{prefix}_goals_against")]

    g = rows.groupBy("team_name").agg(*record(F.col("is_home"), "home"), *record(~F.col("is_home"), "away"))
    home_ppm = F.try_divide(F.col("home_points"), F.col("home_played"))
    away_ppm = F.try_divide(F.col("away_points"), F.col("away_played"))
    pts = g.withColumns({
        "home_points": F.col("home_won") * 3 + F.col("home_drawn"),
        "away_points": F.col("away_won") * 3 + F.col("away_drawn")})
    return pts.withColumn("home_advantage", (home_ppm - away_ppm).cast("double")).select(
        "team_name", "home_played", "home_won", "home_drawn", "home_goals_for", "home_goals_against",
        "away_played", "away_won", "away_drawn", "away_goals_for", "away_goals_against",
        "home_points", "away_points", "home_advantage")


def division_discipline_trend(stored: DataFrame) -> DataFrame:
    """Per division and season: cards and fouls per match over matches with both sides recorded."""
    covered = (F.col("home_yellow").isNotNull() & F.col("away_yellow").isNotNull() & F.col("home_red").isNotNull()
               & F.col("away_red").isNotNull() & F.col("home_fouls").isNotNull() & F.col("away_fouls").isNotNull())
    g = stored.groupBy("division_name", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(covered).alias("matches_with_card_data"),
        F.sum(F.when(covered, F.col("home_yellow") + F.col("away_yellow"))).alias("yellow"),
        F.sum(F.when(covered, F.col("home_red") + F.col("away_red"))).alias("red"),
        F.sum(F.when(covered, F.col("home_fouls") + F.col("away_fouls"))).alias("fouls"))
    n = F.col("matches_with_card_data")
    return g.select("division_name", "season", "matches", "matches_with_card_data",
                    rounded_ratio(F.col("yellow"), n, 3).alias("yellow_per_match"),
                    rounded_ratio(F.col("red"), n, 3).alias("red_per_match"),
                    rounded_ratio(F.col("fouls"), n, 3).alias("fouls_per_match"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SEASON_STANDINGS_SQL = _with(TEAM_MATCHES_CTES, """SELECT season, division_name, team_name, played, won, drawn,
  played - won - drawn AS lost, goals_for, goals_against, goals_for - goals_against AS goal_difference, points,
  CAST(rank() OVER (PARTITION BY season, division_name
                    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER) AS position
FROM (SELECT season, division_name, team_name, count(*) AS played, count(*) FILTER (WHERE won) AS won,
        count(*) FILTER (WHERE ft_result = 'D') AS drawn, CAST(sum(goals_for) AS BIGINT) AS goals_for,
        CAST(sum(goals_against) AS BIGINT) AS goals_against, CAST(sum(points) AS BIGINT) AS points
      FROM one_side GROUP BY 1, 2, 3)""")

HEAD_TO_HEAD_RECORDS_SQL = _with(STORED_MATCHES_CTES, """SELECT least(home_team, away_team) AS team_a,
  greatest(home_team, away_team) AS team_b, count(*) AS matches,
  count(*) FILTER (WHERE (ft_result = 'H' AND home_team < away_team) OR (ft_result = 'A' AND away_team < home_team))
    AS team_a_wins,
  count(*) FILTER (WHERE (ft_result = 'H' AND home_team > away_team) OR (ft_result = 'A' AND away_team > home_team))
    AS team_b_wins,
  count(*) FILTER (WHERE ft_result = 'D') AS draws,
  CAST(sum(CASE WHEN home_team < away_team THEN ft_home_goals ELSE ft_away_goals END) AS BIGINT) AS team_a_goals,
  CAST(sum(CASE WHEN home_team < away_team THEN ft_away_goals ELSE ft_home_goals END) AS BIGINT) AS team_b_goals
FROM stored WHERE home_team <> away_team GROUP BY 1, 2""")

DIVISION_SEASON_SUMMARY_SQL = _with(STORED_MATCHES_CTES + """,
names AS (SELECT season, division_name, home_team AS t FROM stored
          UNION ALL SELECT season, division_name, away_team FROM stored),
tc AS (SELECT season, division_name, count(DISTINCT t) AS teams FROM names GROUP BY 1, 2)""",
 """SELECT s.season, s.division_name, count(*) AS matches, tc.teams,
  CAST(sum(ft_home_goals + ft_away_goals) AS BIGINT) AS goals,
  sum(ft_home_goals + ft_away_goals) / count(*) AS avg_goals_per_match,
  count(*) FILTER (WHERE ft_result = 'H') AS home_wins, count(*) FILTER (WHERE ft_result = 'D') AS draws,
  count(*) FILTER (WHERE ft_result = 'A') AS away_wins
FROM stored s JOIN tc ON tc.season = s.season AND tc.division_name = s.division_name
GROUP BY s.season, s.division_name, tc.teams""")

COVERAGE_BY_SEASON_SQL = _with(STORED_MATCHES_CTES, """SELECT season, division_name, count(*) AS matches,
  100.0 * count(home_shots) / count(*) AS shots_pct, 100.0 * count(home_fouls) / count(*) AS fouls_pct,
  100.0 * count(home_yellow) / count(*) AS cards_pct, 100.0 * count(home_elo) / count(*) AS elo_pct,
  100.0 * count(ht_home_goals) / count(*) AS halftime_pct
FROM stored GROUP BY 1, 2""")

TEAM_WIN_STREAKS_SQL = _with(TEAM_MATCHES_CTES + """,
marked AS (
  SELECT team_name, match_date, won,
    sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (PARTITION BY team_name ORDER BY match_date, src_pos
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM one_side),
runs AS (SELECT team_name, run_id, count(*) AS len, min(match_date) AS s, max(match_date) AS e
         FROM marked WHERE won GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY team_name ORDER BY len DESC, run_id) AS rn FROM runs)""",
 """SELECT t.team_name, t.matches, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_win_streak,
  b.s AS streak_start, b.e AS streak_end
FROM (SELECT team_name, count(*) AS matches FROM one_side GROUP BY 1) t
LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.team_name = t.team_name""")

TEAM_PROFILE_SQL = _with(TEAM_MATCHES_CTES + f""",
v_avg AS ({_v.AVG_GOALS_PER_TEAM_BODY}),
v_tier AS ({_v.TEAM_PERFORMANCE_TIER_BODY}),
v_shoot AS ({_v.TEAM_SHOOTING_EFFICIENCY_BODY}),
v_aggr AS ({_v.TEAM_AGGRESSIVENESS_BODY}),
v_score AS ({_v.TEAM_SCORING_EFFICIENCY_BODY}),
span AS (SELECT team_name, min(match_date) AS first_match, max(match_date) AS last_match,
           count(DISTINCT season) AS seasons FROM team_matches GROUP BY 1)""",
 """SELECT t.team_name, a.matches_played, a.avg_goals_scored, t.win_ratio, t.performance_tier,
  s.shooting_accuracy, g.aggressiveness_score, e.goals_per_shot, p.first_match, p.last_match, p.seasons
FROM v_tier t JOIN v_avg a ON a.team_name = t.team_name JOIN v_shoot s ON s.team_name = t.team_name
JOIN v_aggr g ON g.team_name = t.team_name JOIN v_score e ON e.team_name = t.team_name
JOIN span p ON p.team_name = t.team_name""")

LEAGUE_KPIS_SQL = _with(STORED_MATCHES_CTES, """SELECT count(*) AS matches,
  (SELECT count(*) FROM (SELECT home_team FROM stored UNION SELECT away_team FROM stored)) AS teams,
  count(DISTINCT division_name) AS divisions, avg(ft_home_goals + ft_away_goals) AS avg_goals_per_match
FROM stored""")

KPI_CUBE_SQL = _with(STORED_MATCHES_CTES + """,
placed AS (SELECT s.*, r.country_code FROM stored s LEFT JOIN league_register r USING (division_name)),
sides AS (
  SELECT season, country_code, division_name, division_name AS d, home_team AS team_name, 1 AS n, ft_home_goals + ft_away_goals AS goals FROM placed
  UNION ALL SELECT season, country_code, division_name, division_name, away_team, 0, 0 FROM placed
)""", """SELECT CASE GROUPING(season, country_code, division_name) WHEN 7 THEN 'all' WHEN 3 THEN 'season' WHEN 5 THEN 'country'
    WHEN 4 THEN 'division' WHEN 1 THEN 'season_country' ELSE 'season_division' END AS level,
  season, country_code, division_name, CAST(sum(n) AS BIGINT) AS matches, count(DISTINCT team_name) AS teams,
  count(DISTINCT d) AS divisions,
  sum(goals) / sum(n) AS avg_goals_per_match
FROM sides GROUP BY GROUPING SETS ((), (season), (country_code), (country_code, division_name), (season, country_code),
  (season, country_code, division_name))""")

DIVISION_SHARE_SQL = _with(STORED_MATCHES_CTES + f",\nv_div AS ({_v.DIVISION_STATS_BODY})",
                           """SELECT division_name, total_matches, avg_goals_per_match,
  total_matches / sum(total_matches) OVER () AS match_share FROM v_div""")

TEAM_SEASON_SLICE_SQL = _with(TEAM_MATCHES_CTES + f",\nv_rank AS ({_v.TEAM_SEASON_RANKING_BODY})",
                              """SELECT * FROM v_rank
WHERE team_name IN ('Vörnstad SK', 'O''Kerrin Athletic') AND season IN ('2019-20', '2020-21')""")

TIER_BREAKDOWN_SQL = _with(TEAM_MATCHES_CTES + f",\nv_tier AS ({_v.TEAM_PERFORMANCE_TIER_BODY})",
                           "SELECT performance_tier, count(*) AS teams FROM v_tier GROUP BY 1")

TOP_AGGRESSIVE_SQL = _with(TEAM_MATCHES_CTES + f",\nv AS ({_v.TEAM_AGGRESSIVENESS_BODY})",
                           """SELECT * FROM v WHERE sufficient_data AND aggressiveness_score IS NOT NULL
ORDER BY aggressiveness_score DESC, team_name LIMIT 20""")

TOP_ELO_SQL = _with(TEAM_MATCHES_CTES + f",\nv AS ({_v.TEAM_ELO_TREND_BODY})",
                    "SELECT * FROM v ORDER BY avg_elo DESC, team_name, month LIMIT 20")

TOP_FINISHERS_SQL = _with(TEAM_MATCHES_CTES + f",\nv AS ({_v.TEAM_SCORING_EFFICIENCY_BODY})",
                          """SELECT * FROM v WHERE sufficient_data AND goals_per_shot IS NOT NULL
ORDER BY goals_per_shot DESC, team_name LIMIT 20""")

TOP_SHOOTING_SQL = _with(TEAM_MATCHES_CTES + f",\nv AS ({_v.TEAM_SHOOTING_EFFICIENCY_BODY})",
                         "SELECT * FROM v WHERE sufficient_data ORDER BY total_shots DESC, team_name LIMIT 20")

TOP_WIN_RATIO_SQL = _with(TEAM_MATCHES_CTES + f",\nv AS ({_v.WIN_RATIO_PER_TEAM_BODY})",
                          "SELECT * FROM v WHERE win_ratio IS NOT NULL ORDER BY win_ratio DESC, team_name LIMIT 20")

TOP_RIVALRIES_SQL = _with(STORED_MATCHES_CTES + f",\nv AS ({_v.TEAM_GOAL_DIFFERENCE_BODY})",
                          """SELECT * FROM v ORDER BY abs(goal_difference) DESC, home_team, away_team LIMIT 20""")

MATCHES_IN_DIVISION_SQL = _with(STORED_MATCHES_CTES, """SELECT match_id, match_date, season, division_name,
  home_team, away_team, ft_home_goals, ft_away_goals, ft_result FROM stored WHERE division_name = 'EN1'""")

MATCHES_MISSING_SCORE_SQL = _with(STORED_MATCHES_CTES, """SELECT match_id, match_date, home_team, away_team,
  ft_home_goals, ft_away_goals FROM stored WHERE ft_home_goals IS NULL""")

DIVISION_STATS_SQL = _v.DIVISION_STATS_SQL

TEAM_HOME_AWAY_SPLIT_SQL = _with(TEAM_MATCHES_CTES, """SELECT *, (home_won * 3 + home_drawn) AS home_points,
  (away_won * 3 + away_drawn) AS away_points,
  CAST((home_won * 3 + home_drawn) / NULLIF(home_played, 0) - (away_won * 3 + away_drawn) / NULLIF(away_played, 0)
    AS DOUBLE) AS home_advantage
FROM (SELECT team_name,
  count(*) FILTER (WHERE is_home) AS home_played, count(*) FILTER (WHERE is_home AND won) AS home_won,
  count(*) FILTER (WHERE is_home AND points = 1) AS home_drawn,
  CAST(coalesce(sum(goals_for) FILTER (WHERE is_home), 0) AS BIGINT) AS home_goals_for,
  CAST(coalesce(sum(goals_against) FILTER (WHERE is_home), 0) AS BIGINT) AS home_goals_against,
  count(*) FILTER (WHERE NOT is_home) AS away_played, count(*) FILTER (WHERE NOT is_home AND won) AS away_won,
  count(*) FILTER (WHERE NOT is_home AND points = 1) AS away_drawn,
  CAST(coalesce(sum(goals_for) FILTER (WHERE NOT is_home), 0) AS BIGINT) AS away_goals_for,
  CAST(coalesce(sum(goals_against) FILTER (WHERE NOT is_home), 0) AS BIGINT) AS away_goals_against
  FROM team_matches WHERE NOT is_self_match GROUP BY team_name)""")

_COVERED = ("home_yellow IS NOT NULL AND away_yellow IS NOT NULL AND home_red IS NOT NULL AND away_red IS NOT NULL"
            " AND home_fouls IS NOT NULL AND away_fouls IS NOT NULL")

DIVISION_DISCIPLINE_TREND_SQL = _with(STORED_MATCHES_CTES, f"""SELECT division_name, season, matches,
  matches_with_card_data,
  {sql_rounded_ratio("y", "matches_with_card_data", 3)} AS yellow_per_match,
  {sql_rounded_ratio("r", "matches_with_card_data", 3)} AS red_per_match,
  {sql_rounded_ratio("f", "matches_with_card_data", 3)} AS fouls_per_match
FROM (SELECT division_name, season, count(*) AS matches, count(*) FILTER (WHERE {_COVERED}) AS matches_with_card_data,
  sum(home_yellow + away_yellow) FILTER (WHERE {_COVERED}) AS y, sum(home_red + away_red) FILTER (WHERE {_COVERED}) AS r,
  sum(home_fouls + away_fouls) FILTER (WHERE {_COVERED}) AS f
  FROM stored GROUP BY 1, 2)""")
