"""Later changes to stored matches: corrected scores, and teams stored under several spellings.

Both write the changed tables as new versions (`Warehouse.replace`), and write nothing when there is nothing to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.league import SEASON_STANDINGS_SQL, STANDING_KEY, season_standings
from touchline.operators.matches import STORED_MATCHES_CTES, TEAM_MATCHES_CTES, team_matches
from touchline.plans.incremental import stored_with_lines
from touchline.plans.pipeline import MatchPipeline
from touchline.plans.warehouse import Warehouse, stored_from_tables
from touchline.session import materialize
from touchline.sources.feed import MATCH_KEY

SCORE = ["ft_home_goals", "ft_away_goals", "ft_result"]


def correct_scores(wh: Warehouse, clean_rows: DataFrame) -> int:
    """Give every stored match the score of its last clean line in the same division; return how many changed.

    Keys and all other columns stay as they are.
    """
    last = clean_rows.groupBy(*MATCH_KEY, "division_name").agg(F.max_by(F.struct(*SCORE), "src_pos").alias("score"))
    changes = materialize(
        stored_from_tables(wh).join(last, [*MATCH_KEY, "division_name"])
        .where(~F.struct(*SCORE).eqNullSafe(F.col("score"))).select("match_id", "score"), "corrections")
    count = changes.count()
    if count:
        fact = wh.table("fact_matches").join(changes, "match_id", "left")
        wh.replace("fact_matches", fact.withColumns({
            c: F.when(F.col("score").isNull(), F.col(c)).otherwise(F.col(f"score.{c}")) for c in SCORE}))
    return count


def changed_standings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Teams whose points, goal difference or position differ between two states of the league tables."""
    shown = ["points", "goal_difference", "position"]
    sides = [table.select(*STANDING_KEY, *[F.col(c).alias(f"{c}_{when}") for c in shown])
             for table, when in ((before, "before"), (after, "after"))]
    differs = " OR ".join(f"NOT {c}_before <=> {c}_after" for c in shown)
    return sides[0].join(sides[1], STANDING_KEY).where(differs).select(
        *STANDING_KEY, *[f"{c}_{when}" for c in shown for when in ("before", "after")])


def apply_score_corrections(pipeline: MatchPipeline, wh: Warehouse) -> DataFrame:
    """Correct the stored scores from the pipeline's feed and return the changes in the league tables."""
    before = materialize(season_standings(team_matches(stored_from_tables(wh))), "standings")
    correct_scores(wh, pipeline.clean)
    return changed_standings(before, season_standings(team_matches(stored_from_tables(wh))))


def kept_spellings(wh: Warehouse) -> DataFrame:
    """(team_key, kept_key) for every spelling of teams that have several: names that differ in letter case only.

    The spelling in most stored matches is kept; of equally frequent ones, the first by code point.
    """
    named = wh.table("fact_matches").select(F.explode(F.array_distinct(F.array("home_team_key", "away_team_key"))).alias("team_key"))
    counts = named.groupBy("team_key").agg(F.count(F.lit(1)).alias("matches"))
    teams = wh.table("dim_team").join(counts, "team_key", "left").withColumn("team", F.lower("team_name"))
    spellings = Window.partitionBy("team")
    best = spellings.orderBy(F.desc(F.coalesce("matches", F.lit(0))), "team_name")
    return (teams.withColumns({"kept_key": F.first("team_key").over(best), "spellings": F.count(F.lit(1)).over(spellings)})
            .where("spellings > 1").select("team_key", "kept_key"))


def merge_team_spellings(wh: Warehouse) -> int:
    """Store each team under one spelling and key; return how many spellings were dropped.

    Matches that become the same one keep the row delivered first. The fact is replaced before the team
    dimension, so every stored key has its name at any time, and a run that was stopped can be repeated.
    Loads know the names in the feed only: merge again after a load.
    """
    kept = materialize(kept_spellings(wh), "spellings")
    dropped = kept.where("team_key <> kept_key")
    count = dropped.count()
    if count:
        fact = wh.table("fact_matches")
        for side in ("home", "away"):
            fact = fact.join(kept.select(F.col("team_key").alias(f"{side}_team_key"), F.col("kept_key").alias(f"{side}_kept")),
                             f"{side}_team_key", "left")
        concerned = F.coalesce("home_kept", "away_kept").isNotNull()
        renamed = fact.where(concerned).withColumns(
            {f"{side}_team_key": F.coalesce(f"{side}_kept", f"{side}_team_key") for side in ("home", "away")})
        first = Window.partitionBy("date_key", "home_team_key", "away_team_key").orderBy("match_id")
        merged = renamed.withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth")
        wh.replace("fact_matches", fact.where(~concerned).unionByName(merged))
        wh.replace("dim_team", wh.table("dim_team").join(dropped, "team_key", "left_anti"))
    return count


def merged_matches(pipeline: MatchPipeline, wh: Warehouse) -> DataFrame:
    """Merge the spellings and return all remaining matches with the line each comes from, and whether a name changed."""
    old = materialize(stored_from_tables(wh).select("match_id", F.struct("home_team", "away_team").alias("old")), "old-names")
    merge_team_spellings(wh)
    return stored_with_lines(wh, pipeline.ranked_files).join(old, "match_id").select(
        *MATCH_KEY, "division_name", "season", *SCORE, "feed_id", "line_no",
        (F.struct("home_team", "away_team") != F.col("old")).alias("renamed"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_STANDINGS = SEASON_STANDINGS_SQL.removeprefix(f"WITH {TEAM_MATCHES_CTES}")
_CORRECTED_CTES = TEAM_MATCHES_CTES.replace("\nstored AS (", "\nfirst_stored AS (").replace("team_matches AS (", """last_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team, division_name ORDER BY src_pos DESC) AS nth
    FROM clean) WHERE nth = 1
),
stored AS (
  SELECT f.* REPLACE (l.ft_home_goals AS ft_home_goals, l.ft_away_goals AS ft_away_goals, l.ft_result AS ft_result)
  FROM first_stored f JOIN last_lines l USING (match_date, home_team, away_team, division_name)
),
team_matches AS (""", 1)

APPLY_SCORE_CORRECTIONS_SQL = f"""WITH before AS (WITH {TEAM_MATCHES_CTES} {_STANDINGS}),
after AS (WITH {_CORRECTED_CTES} {_STANDINGS})
SELECT season, division_name, team_name, b.points AS points_before, a.points AS points_after,
  b.goal_difference AS goal_difference_before, a.goal_difference AS goal_difference_after,
  b.position AS position_before, a.position AS position_after
FROM before b JOIN after a USING (season, division_name, team_name)
WHERE (b.points, b.goal_difference, b.position) IS DISTINCT FROM (a.points, a.goal_difference, a.position)"""

MERGE_TEAM_SPELLINGS_SQL = f"""WITH {STORED_MATCHES_CTES},
names AS (
  SELECT home_team AS name FROM stored UNION ALL SELECT away_team FROM stored WHERE away_team <> home_team
),
kept_names AS (
  SELECT name, first(name) OVER (PARTITION BY lower(name) ORDER BY n DESC, name) AS kept_name
  FROM (SELECT name, count(*) AS n FROM names GROUP BY name)
),
merged AS (
  SELECT s.* REPLACE (h.kept_name AS home_team, a.kept_name AS away_team),
    h.kept_name <> h.name OR a.kept_name <> a.name AS renamed
  FROM stored s JOIN kept_names h ON h.name = s.home_team JOIN kept_names a ON a.name = s.away_team
)
SELECT match_date, home_team, away_team, division_name, season, ft_home_goals, ft_away_goals, ft_result,
  feed_id, line_no, renamed
FROM merged QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team ORDER BY src_pos) = 1"""
