"""Named jobs over a folder of feed tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(match_feed, feed_files, feed_lines, league_register) and returns a DataFrame.
They are what a scheduler or notebook calls; the logic lives in the operators.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import dates
from touchline.operators import (aliases, approx, audits, chains, cleaning, consensus, dimensions, league, matches, prediction,
                                 revisions, shifts, strength, timeline, title_race, views)
from touchline.operators.cleaning import MANDATORY_COLUMNS
from touchline.operators.matches import STORED_COLUMNS, TEAM_MATCH_COLUMNS
from touchline.plans import amendments, bucketed, incremental, stored_views, warehouse, withdrawal
from touchline.plans.pipeline import MatchPipeline
from touchline.sources import csv_upload
from touchline.session import materialize, shuffle_partitions
from touchline.sources.feed import (FEED_COLUMNS, LINE_ID, MATCH_KEY, FeedTables, read_match_feed, read_table)

log = logging.getLogger(__name__)


def _pipeline(spark: SparkSession, base_dir: str, **kw) -> MatchPipeline:
    return MatchPipeline.from_dir(spark, base_dir, cleaning.REPORT_AS_OF, **kw)


# --- cleaning ---------------------------------------------------------------

def clean_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All feed rows that pass the cleaning chain, with the 30 feed columns.

    Before returning, it reports on the raw feed: the null profile and the
    funnel are logged (28 and 3 rows), and the non-ASCII team names are
    written as a report table under the work folder.
    """
    feed = read_match_feed(spark, base_dir)
    report_cleaning(spark, feed)
    return cleaning.clean_matches(feed, cleaning.REPORT_AS_OF).select(*LINE_ID, *FEED_COLUMNS)


def report_cleaning(spark: SparkSession, feed: DataFrame) -> str:
    """Log the null profile and funnel of a raw feed, write its non-ASCII names; return the report folder."""
    profile = [(r.column_name, r.null_count, r.null_pct) for r in cleaning.null_profile(feed).collect()]
    log.info("null profile (column, NULLs, percent): %s", profile)
    funnel = [tuple(r) for r in cleaning.cleaning_funnel(feed, cleaning.REPORT_AS_OF).collect()]
    log.info("cleaning funnel (stage, in, out, dropped): %s", funnel)
    out = warehouse.fresh_root(spark, "cleaning-report")
    cleaning.non_ascii_teams(feed).write.parquet(f"{out}/non_ascii_teams")
    log.warning("team names with non-ASCII characters: %d (listed in %s/non_ascii_teams)",
                spark.read.parquet(f"{out}/non_ascii_teams").count(), out)
    return out


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing values per feed column on the raw feed (NaN counts as missing for ratings)."""
    return cleaning.null_profile(read_match_feed(spark, base_dir))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with all six mandatory fields present, unchanged."""
    return cleaning.drop_incomplete(read_match_feed(spark, base_dir)).select(*LINE_ID, *MANDATORY_COLUMNS)


def trim_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both team names of every feed row with Unicode white space stripped from both ends."""
    return cleaning.trim_team_names(read_match_feed(spark, base_dir)).select(*LINE_ID, "home_team", "away_team")


def repair_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both team names of every feed row trimmed and with known misspellings replaced."""
    return cleaning.clean_names_only(read_match_feed(spark, base_dir))


def non_ascii_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned team names that still hold non-ASCII characters (a warning list)."""
    return cleaning.non_ascii_teams(read_match_feed(spark, base_dir))


def drop_negative_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with both full-time scores zero or more."""
    return (cleaning.drop_negative_goals(read_match_feed(spark, base_dir))
            .select(*LINE_ID, "ft_home_goals", "ft_away_goals"))


def drop_future_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose date parses as yyyy-MM-dd and is not after the cut-off, with the date."""
    return (cleaning.drop_future_dates(read_match_feed(spark, base_dir), cleaning.REPORT_AS_OF)
            .select(*LINE_ID, "match_date"))


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, out and dropped at each of the three row filters, in order."""
    return cleaning.cleaning_funnel(read_match_feed(spark, base_dir), cleaning.REPORT_AS_OF)


# --- stored matches and views ---------------------------------------------

def stored_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deduplicated match fact in name form (the rows load_warehouse stores)."""
    return _pipeline(spark, base_dir).stored.select(*STORED_COLUMNS)


def team_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored match from each side, with that side's goals, result, points and statistics."""
    return _pipeline(spark, base_dir).written().team_rows.select(*TEAM_MATCH_COLUMNS)


def avg_goals_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: matches and mean goals scored, conceded and in total."""
    return views.avg_goals_per_team(_pipeline(spark, base_dir).team_rows)


def win_ratio_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: share of matches won, from the recorded result."""
    return views.win_ratio_per_team(_pipeline(spark, base_dir).team_rows)


def division_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division: stored matches and mean goals per match."""
    return views.division_stats(_pipeline(spark, base_dir).stored)


def team_elo_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and calendar month: mean pre-match rating, exactly rounded to 2 decimals."""
    return views.team_elo_trend(_pipeline(spark, base_dir).team_rows)


def team_shooting_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: shot totals and on-target share over matches with both recorded."""
    return views.team_shooting_efficiency(_pipeline(spark, base_dir).team_rows)


def team_aggressiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: foul and card totals and a discipline score over fully recorded matches."""
    return views.team_aggressiveness(_pipeline(spark, base_dir).team_rows)


def team_scoring_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: goals per shot and per shot on target, each over its own recorded matches."""
    return views.team_scoring_efficiency(_pipeline(spark, base_dir).team_rows)


def team_goal_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ordered (home, away) pair: summed goal difference."""
    return views.team_goal_difference(_pipeline(spark, base_dir).stored)


def team_season_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season, division and team: wins and goals, each ranked within season and division."""
    return views.ranked_season_totals(materialize(views.season_totals(_pipeline(spark, base_dir).team_rows), "season-totals"))


def team_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and match: points and goals with running sums through the season."""
    used = ["season", "match_date", "team_name", "src_pos", "points", "goals_for", "is_home", "is_self_match"]
    return views.team_running_totals(materialize(_pipeline(spark, base_dir).written().team_rows.select(*used), "team-rows"))


def team_mom_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goals per team, season and month, with the directly preceding month's goals and change."""
    return views.team_mom_goals(_pipeline(spark, base_dir).team_rows)


def team_performance_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: win ratio and a performance tier (Insufficient Data, High, Mid, Low)."""
    return views.team_performance_tier(_pipeline(spark, base_dir).team_rows)


# --- dimensions and keys ------------------------------------------------------

# Files delivered before this instant form the dimensions checked by unmapped_keys.
EARLY_CUTOFF = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)


def dim_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team dimension: keys by first appearance, home names first."""
    return dimensions.dim_team(_pipeline(spark, base_dir).stored)


def list_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The team dimension as stored: key and name."""
    return dimensions.dim_team(_pipeline(spark, base_dir).stored)


def dim_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """The division dimension: keys by first appearance and the stored season style."""
    p = _pipeline(spark, base_dir)
    return dimensions.dim_division(p.clean, p.tables.league_register)


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension: every day from the first to the last clean match date."""
    return dimensions.dim_date(_pipeline(spark, base_dir).clean)


def assign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team keys given file by file in delivery order, with the file that gave each key."""
    return dimensions.assign_team_keys_by_batch(_pipeline(spark, base_dir).clean)


def map_team_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home and away team keys for every clean row."""
    p = _pipeline(spark, base_dir).written()
    return (dimensions.map_team_keys(p.clean, dimensions.dim_team(p.clean))
            .select(*LINE_ID, "home_team_key", "away_team_key"))


def map_division_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division key and stored season style for every clean row."""
    p = _pipeline(spark, base_dir).staged()
    divisions = dimensions.dim_division(p.clean, p.tables.league_register)
    return (dimensions.map_division_keys(p.clean, divisions)
            .select(*LINE_ID, "division_key", "season_style"))


def unmapped_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the whole feed checked against dimensions built from files before 2015."""
    p = _pipeline(spark, base_dir).staged()
    early = p.clean.filter(F.col("delivered_at") < F.lit(EARLY_CUTOFF))
    return dimensions.unmapped_keys(p.clean, dimensions.dim_team(early),
                                    dimensions.dim_division(early, p.tables.league_register))


def date_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yyyyMMdd day key of every clean row."""
    clean = _pipeline(spark, base_dir).clean
    return clean.select(*LINE_ID, "match_date", dates.date_key("match_date").alias("date_key"))


def season_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The season of every clean row, from its division's season style."""
    p = _pipeline(spark, base_dir)
    labelled = matches.with_season(p.clean, p.tables.league_register)
    return labelled.select(*LINE_ID, "division_name", "match_date", "season_style", "season")


def fact_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match fact in key form: dimension keys, season and all measures."""
    p = _pipeline(spark, base_dir).staged()
    return dimensions.fact_matches(p.stored, dimensions.dim_team(p.stored),
                                   dimensions.dim_division(p.clean, p.tables.league_register))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the four built tables against NOT NULL, key, unique, FK, length and range rules."""
    p = _pipeline(spark, base_dir).staged()
    # Ratings stay doubles here: values too large for the fact's decimals are to be counted.
    stored = materialize(matches.stored_matches(p.clean, p.tables.league_register, "double"), "stored")
    teams = dimensions.dim_team(stored)
    divisions = dimensions.dim_division(p.clean, p.tables.league_register)
    fact = materialize(dimensions.fact_matches(stored, teams, divisions), "fact")
    return dimensions.constraint_violations(teams, dimensions.dim_date(p.clean), divisions, fact)


# --- audits -------------------------------------------------------------------

def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every rejected line with its reason to a new quarantine table and return it."""
    p = _pipeline(spark, base_dir, with_row_uid=True)
    out = warehouse.fresh_root(spark, "quarantine")
    audits.rejected_rows(p.ordered_feed, p.as_of, p.repairs).write.parquet(out)
    return spark.read.parquet(out)


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ignored lines that repeat a stored match with different content (corrections, other divisions)."""
    repeated = matches.repeated_lines(_pipeline(spark, base_dir).written().clean)
    return audits.conflicting_duplicates(materialize(repeated, "repeated"))


def self_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches in which a team is recorded as playing itself."""
    return audits.self_matches(_pipeline(spark, base_dir).stored)


def score_consistency_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches whose recorded values contradict each other, one row per issue."""
    return audits.score_consistency_audit(_pipeline(spark, base_dir).stored)


def late_arriving_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches whose line arrived more than 30 days after the match."""
    return audits.late_arriving_matches(_pipeline(spark, base_dir).stored)


def feed_batch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: lines read, dropped by each rule, clean, stored and duplicate."""
    p = _pipeline(spark, base_dir)
    return audits.feed_batch_audit(p.ordered_feed, p.stored, p.as_of)


# --- league reports -------------------------------------------------------------

def coverage_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and division: share of stored matches with each measure recorded."""
    return league.coverage_by_season(_pipeline(spark, base_dir).stored)


def division_season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and division: matches, teams, goals and the home/draw/away split."""
    return league.division_season_summary(_pipeline(spark, base_dir).stored)


def season_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """League table per season and division with positions."""
    return league.ranked_standings(materialize(league.standing_totals(_pipeline(spark, base_dir).team_rows), "season-totals"))


def head_to_head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unordered pair of teams: meetings, wins of each, draws and goals of each."""
    return league.head_to_head_records(_pipeline(spark, base_dir).stored)


def team_win_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: longest run of consecutive wins with its first and last dates."""
    used = ["team_name", "match_date", "src_pos", "won", "is_home", "is_self_match"]
    return league.team_win_streaks(materialize(_pipeline(spark, base_dir).team_rows.select(*used), "team-rows"))


def team_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per team from the per-team views."""
    return league.team_profile(_pipeline(spark, base_dir).written().team_rows)


def league_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures: matches, teams, divisions, mean goals per match."""
    return league.league_kpis(_pipeline(spark, base_dir).stored)


def kpi_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures at every level a dashboard drills through, from everything to one division's season."""
    p = _pipeline(spark, base_dir)
    return league.kpi_cube(p.stored, p.tables.league_register)


def winning_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every team of a season, the shortest chain of wins that links it to the champion."""
    p = _pipeline(spark, base_dir).staged()
    return chains.winning_chains(p.stored, league.season_standings(p.team_rows))


def division_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Division statistics with each division's share of all stored matches."""
    return league.division_share(views.division_stats(_pipeline(spark, base_dir).stored))


# Teams and seasons shown by the default season slice.
SLICE_TEAMS = ["Vörnstad SK", "O'Kerrin Athletic"]
SLICE_SEASONS = ["2019-20", "2020-21"]


def team_season_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season ranking rows of chosen teams and seasons, ranks from the full ranking."""
    ranking = views.ranked_season_totals(materialize(views.season_totals(_pipeline(spark, base_dir).team_rows), "season-totals"))
    return league.team_season_slice(ranking, SLICE_TEAMS, SLICE_SEASONS)


def tier_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of teams in each performance tier."""
    return league.tier_breakdown(views.team_performance_tier(_pipeline(spark, base_dir).team_rows))


def top_aggressive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most aggressive teams among those with enough card data."""
    return league.top_aggressive(views.team_aggressiveness(_pipeline(spark, base_dir).team_rows))


def top_elo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest monthly mean ratings."""
    return league.top_elo(views.team_elo_trend(_pipeline(spark, base_dir).team_rows))


def top_finishers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best goals-per-shot teams among those with enough shot data."""
    return league.top_finishers(views.team_scoring_efficiency(_pipeline(spark, base_dir).team_rows))


def top_shooting(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 teams with most shots among those with enough shot data, with accuracy."""
    return league.top_shooting(views.team_shooting_efficiency(_pipeline(spark, base_dir).team_rows))


def top_win_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best win ratios."""
    return league.top_win_ratio(views.win_ratio_per_team(_pipeline(spark, base_dir).team_rows))


def top_rivalries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most one-sided ordered pairings by absolute goal difference."""
    return league.top_rivalries(views.team_goal_difference(_pipeline(spark, base_dir).stored))


# Division shown by the default division query.
DEFAULT_DIVISION = "EN1"


def matches_in_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches of division EN1 (exact code)."""
    stored = _pipeline(spark, base_dir).stored
    return stored.filter(F.col("division_name") == DEFAULT_DIVISION).select(
        "match_id", "match_date", "season", "division_name", "home_team", "away_team",
        "ft_home_goals", "ft_away_goals", "ft_result")


def matches_missing_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored matches with no home full-time score; empty after cleaning."""
    stored = _pipeline(spark, base_dir).stored
    return stored.filter(F.col("ft_home_goals").isNull()).select(
        "match_id", "match_date", "home_team", "away_team", "ft_home_goals", "ft_away_goals")


def team_home_away_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team: home and away records side by side and the points-per-match gap."""
    return league.team_home_away_split(_pipeline(spark, base_dir).team_rows)


def division_discipline_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division and season: cards and fouls per match over fully recorded matches."""
    return league.division_discipline_trend(_pipeline(spark, base_dir).stored)


# --- approximate and predictive -----------------------------------------------------

def approx_distinct_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and division: exact matches and estimated distinct teams (HyperLogLog++)."""
    return approx.approx_distinct_teams(_pipeline(spark, base_dir).stored)


def approx_goal_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division: approximate median, 90th and 99th percentile of total goals."""
    return approx.approx_goal_quantiles(_pipeline(spark, base_dir).stored)


def result_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home, draw and away probabilities for 2020 on, from a model trained on earlier matches."""
    return prediction.result_model(_pipeline(spark, base_dir).staged().stored)


def season_form_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form guide: each team's points from its last five matches before every match date of a season."""
    return timeline.season_form_table(_pipeline(spark, base_dir).team_rows)


def rating_change_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each team's rating before a match against its next recorded rating."""
    used = ["match_date", "home_team", "away_team", "team_name", "is_home", "is_self_match", "points", "elo", "opponent_elo",
            "src_pos"]
    return timeline.rating_change_per_match(materialize(_pipeline(spark, base_dir).team_rows.select(*used), "team-rows"))


def fixture_congestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per team and season, the most matches it had to play within any 14 days."""
    return timeline.fixture_congestion(_pipeline(spark, base_dir).team_rows)


def season_strength_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team of a season rated from results alone, as many provider ratings are missing."""
    return strength.season_strength_ratings(_pipeline(spark, base_dir).stored)


def rating_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The months in which a team's rating moved to a lasting new level."""
    return shifts.rating_shifts(views.team_elo_trend(_pipeline(spark, base_dir).team_rows))


def team_alias_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team names at most two edits apart, to extend the hand-kept list of name repairs."""
    return aliases.team_alias_candidates(_pipeline(spark, base_dir).team_rows)


def match_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every version of each match as a history table, for reports as of a past day."""
    return materialize(revisions.match_revisions(_pipeline(spark, base_dir).clean), "match-revisions")


def provider_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where providers contradict each other: each value's probability, and the reliability of those who report it."""
    p = _pipeline(spark, base_dir).written()
    # Providers can only contradict each other on a match that has several lines.
    return consensus.provider_consensus(matches.repeated_lines(p.clean), p.tables.feed_files)


def title_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the halfway point of every season, each team's chance of winning its league."""
    return title_race.title_odds(_pipeline(spark, base_dir).stored)


# --- warehouse loads ------------------------------------------------------------------

def _loaded_warehouse(spark: SparkSession, pipeline: MatchPipeline, prefix: str) -> warehouse.Warehouse:
    root = warehouse.fresh_root(spark, prefix)
    warehouse.load_warehouse(spark, pipeline, root)
    return warehouse.Warehouse(spark, root)


def load_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole load into a new warehouse under the work folder; return the stored matches."""
    wh = _loaded_warehouse(spark, _pipeline(spark, base_dir), "warehouse")
    return warehouse.stored_from_tables(wh).select(*STORED_COLUMNS)


def publish_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, then register the twelve views by name; return the published names."""
    _loaded_warehouse(spark, _pipeline(spark, base_dir), "warehouse")
    return spark.sql("SHOW VIEWS").where(F.col("viewName").isin(list(views.VIEW_NAMES))).select(
        F.col("viewName").alias("view_name"))


def open_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load once, open the warehouse in a new session by its location alone, and count the rows behind each name."""
    wh = _loaded_warehouse(spark, _pipeline(spark, base_dir), "warehouse")
    other = spark.newSession()
    names = warehouse.open_warehouse(other, wh.root)
    counts = [(name, kind, other.table(name).count()) for name, kind in names.items()]
    return spark.createDataFrame(counts, "name string, kind string, rows bigint")


def export_fact_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write stored matches partitioned by season into a new folder; return rows per season."""
    out = warehouse.fresh_root(spark, "fact-by-season")
    return warehouse.export_fact_by_season(_pipeline(spark, base_dir).written().stored, out)


def _load_in_two_parts(spark: SparkSession, base_dir: str, prefix: str) -> tuple[warehouse.Warehouse, list[MatchPipeline]]:
    """A new warehouse, and the feed as delivered before and from FIRST_LOAD on; every file keeps its place in the order."""
    tables = FeedTables.from_dir(spark, base_dir)
    early = F.col("delivered_at") < F.lit(warehouse.FIRST_LOAD).cast("timestamp")
    parts = []
    for chosen in (early, ~early):
        lines = tables.match_feed.join(tables.feed_files.where(chosen).select("feed_id"), "feed_id", "left_semi")
        parts.append(MatchPipeline(FeedTables(lines, tables.feed_files, tables.league_register), cleaning.REPORT_AS_OF))
    return warehouse.Warehouse(spark, warehouse.fresh_root(spark, prefix)), parts


def refresh_changed_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the fact by season after loading the files up to 2019, load the later files, bring the export up to date."""
    wh, (early, late) = _load_in_two_parts(spark, base_dir, "warehouse")
    out = warehouse.fresh_root(spark, "fact-by-season")
    warehouse.load_warehouse(spark, early, wh.root)
    warehouse.export_fact_by_season(warehouse.stored_from_tables(wh), out)
    warehouse.load_warehouse(spark, late, wh.root, append=True)
    return warehouse.refresh_changed_seasons(warehouse.stored_from_tables(wh), out)


def append_if_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the files up to 2019, withdraw one provider's, append the whole feed; return all matches and which were added."""
    wh, (early, _) = _load_in_two_parts(spark, base_dir, "warehouse")
    warehouse.load_warehouse(spark, early, wh.root)
    withdrawal.withdraw_provider(early, wh, withdrawal.PROVIDER)
    before = materialize(wh.table("fact_matches").select("match_id", F.lit(False).alias("appended")), "before-append")
    whole = _pipeline(spark, base_dir)
    warehouse.load_warehouse(spark, whole, wh.root, append=True)
    return (incremental.stored_with_lines(wh, whole.ranked_files).join(before, "match_id", "left")
            .withColumn("appended", F.coalesce("appended", F.lit(True)))
            .select("match_date", "home_team", "away_team", "division_name", "season", "ft_home_goals", "ft_away_goals",
                    "ft_result", "feed_id", "line_no", "appended"))


def bucketed_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the matches of the files up to 2019 in buckets, append the whole feed; return all matches and which were added."""
    columns = ["match_id", *MATCH_KEY, "division_name", "season", "ft_home_goals", "ft_away_goals", "ft_result"]
    wh, (early, _) = _load_in_two_parts(spark, base_dir, "bucketed-fact")
    table = wh.root.rsplit("/", 1)[-1].replace("-", "_")
    bucketed.create_bucketed(early.stored.select(*columns, F.lit(False).alias("appended")), table, wh.root,
                             shuffle_partitions(spark))
    bucketed.append_bucketed(_pipeline(spark, base_dir).stored.select(*columns, F.lit(True).alias("appended")), table)
    return spark.table(table)


def incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feed file by file into a new warehouse; return the stored lines."""
    p = _pipeline(spark, base_dir)
    root = warehouse.fresh_root(spark, "incremental")
    incremental.incremental_load(spark, p, root)
    return incremental.stored_with_lines(warehouse.Warehouse(spark, root), p.ranked_files)


def withdraw_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, then take one provider's files out again; return the matches that remain and their lines."""
    p = _pipeline(spark, base_dir)
    wh = _loaded_warehouse(spark, p, "warehouse")
    withdrawal.withdraw_provider(p, wh, withdrawal.PROVIDER)
    return withdrawal.remaining_matches(wh, p.ranked_files)


def apply_score_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, then take over the scores that providers corrected later; return the changes in the league tables."""
    p = _pipeline(spark, base_dir)
    return amendments.apply_score_corrections(p, _loaded_warehouse(spark, p, "warehouse"))


def merge_team_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, then merge teams that are stored under several spellings; return the remaining matches."""
    p = _pipeline(spark, base_dir)
    return amendments.merged_matches(p, _loaded_warehouse(spark, p, "warehouse"))


def refresh_stored_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the views after loading the files up to 2019, load the later files, refresh; return both row counts."""
    wh, parts = _load_in_two_parts(spark, base_dir, "warehouse")
    versions = []
    for part in parts:
        warehouse.load_warehouse(spark, part, wh.root, append=True)
        versions.append(stored_views.refresh_stored_views(wh))
    counts = [(name, *[stored_views.stored_view(wh, name, v).count() for v in versions]) for name in views.VIEW_NAMES]
    return spark.createDataFrame(counts, "view_name string, rows_before bigint, rows_after bigint")


# --- uploaded CSV files ------------------------------------------------------------------

def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header fields of each uploaded CSV file with their normalised names."""
    return csv_upload.normalize_columns(read_table(spark, base_dir, "feed_lines"))


def header_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded file: missing and repeated feed columns and whether it is accepted."""
    return csv_upload.header_validation(read_table(spark, base_dir, "feed_lines"))


def scan_matches_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of accepted uploaded files, typed as match_feed rows."""
    return csv_upload.scan_matches_csv(read_table(spark, base_dir, "feed_lines"))


CSV_LOAD_COLUMNS = ["match_id", "match_date", "season", "division_name", "home_team", "away_team",
                    "home_elo", "away_elo", "ft_home_goals", "ft_away_goals", "ft_result",
                    "home_shots", "away_shots", "home_target", "away_target", "home_fouls", "away_fouls",
                    "home_yellow", "away_yellow", "home_red", "away_red"]


def load_warehouse_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole load from uploaded CSV text into a new warehouse; return the stored matches."""
    # The parsed upload is written once (a raw-rows table) before the load reads it.
    scanned = materialize(csv_upload.scan_matches_csv(read_table(spark, base_dir, "feed_lines")), "uploaded")
    tables = FeedTables(scanned, read_table(spark, base_dir, "feed_files"),
                        read_table(spark, base_dir, "league_register"))
    wh = _loaded_warehouse(spark, MatchPipeline(tables, cleaning.REPORT_AS_OF), "warehouse-csv")
    return warehouse.stored_from_tables(wh).select(*CSV_LOAD_COLUMNS)
