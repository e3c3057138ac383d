"""Cleaning rules on hand-written rows (made-up teams and matches)."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.operators import cleaning
from touchline.operators.matches import keep_first
from tests.rows import feed_rows


def test_mandatory_fields(spark):
    rows = [{}, {"match_date": None}, {"home_team": None}, {"away_team": None}, {"ft_home_goals": None},
            {"ft_away_goals": None}, {"ft_result": None}, {"division_name": None}, {"home_team": " "}]
    kept = cleaning.drop_incomplete(feed_rows(spark, rows)).select("line_no").collect()
    assert [r.line_no for r in kept] == [2, 9, 10]


def test_blank_and_padded_names(spark):
    rows = [{"home_team": "\tVörnstad SK ", "away_team": " "}, {"home_team": "  ", "away_team": "X　"}]
    out = cleaning.clean_matches(feed_rows(spark, rows)).orderBy("line_no").collect()
    assert [(r.home_team, r.away_team) for r in out] == [("Vörnstad SK", ""), ("", "X")]


def test_negative_scores(spark):
    rows = [{"ft_home_goals": -1}, {"ft_away_goals": -2}, {"ht_home_goals": -1}, {}]
    kept = cleaning.drop_negative_goals(feed_rows(spark, rows)).select("line_no").collect()
    assert [r.line_no for r in kept] == [4, 5]


def test_dates_against_cut_off(spark):
    rows = [{"match_date": "2025-12-31"}, {"match_date": "2026-01-01"}, {"match_date": "2021-02-30"},
            {"match_date": "TBD"}, {"match_date": "31/12/2019"}, {"match_date": None}]
    out = cleaning.drop_future_dates(feed_rows(spark, rows), "2025-12-31").collect()
    assert [(r.line_no, r.match_date) for r in out] == [(2, dt.date(2025, 12, 31))]


def test_funnel_counts_first_failing_rule(spark):
    rows = [{}, {"ft_result": None}, {"ft_home_goals": -1}, {"ft_home_goals": -1, "match_date": "TBD"},
            {"match_date": "2999-01-01"}, {}]
    funnel = {r.stage: (r.rows_in, r.rows_out, r.rows_dropped)
              for r in cleaning.cleaning_funnel(feed_rows(spark, rows)).collect()}
    assert funnel == {"drop_incomplete": (6, 5, 1), "drop_negative_goals": (5, 3, 2),
                      "drop_future_dates": (3, 2, 1)}


def test_nan_ratings_become_null_and_null_profile_counts_them(spark):
    rows = [{"home_elo": float("nan"), "away_elo": 1500.5}, {"home_elo": None, "away_elo": float("nan")}]
    df = feed_rows(spark, rows)
    out = cleaning.clean_matches(df).orderBy("line_no").collect()
    assert [(r.home_elo, r.away_elo) for r in out] == [(None, 1500.5), (None, None)]
    profile = {r.column_name: (r.null_count, r.null_pct) for r in cleaning.null_profile(df).collect()}
    assert profile["home_elo"] == (2, 100.0) and profile["away_elo"] == (1, 50.0)
    assert profile["division_name"] == (0, 0.0)


def test_cleaning_twice_changes_nothing(spark):
    rows = [{"home_team": " Voernstad SK\t"}, {"match_date": "2999-01-01"}, {"away_team": "OÂ’Kerrin Athletic"}]
    once = cleaning.clean_matches(feed_rows(spark, rows))
    twice = cleaning.clean_matches(once.withColumn("match_date", F.col("match_date").cast("string")))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_non_ascii_report_includes_later_dropped_rows(spark):
    rows = [{"home_team": "Preussen Munster", "match_date": "2999-01-01"}, {"away_team": "Ærø IF"},
            {"home_team": "Café", "ft_result": None}]
    names = {r.team_name for r in cleaning.non_ascii_teams(feed_rows(spark, rows)).collect()}
    assert names == {"Preußen Münster", "Ærø IF"}


def test_first_row_wins_on_duplicates(spark):
    rows = [{"ft_home_goals": 2, "division_name": "EN2"}, {"ft_home_goals": 5}]
    clean = cleaning.clean_matches(feed_rows(spark, rows)).withColumn("src_pos", F.col("line_no").cast("long"))
    kept = keep_first(clean).collect()
    assert [(r.ft_home_goals, r.division_name) for r in kept] == [(2, "EN2")]


def test_observed_metrics_match_reports(spark):
    rows = [{}, {"ft_result": None}, {"match_date": "TBD"}]
    clean, obs = cleaning.clean_with_metrics(feed_rows(spark, rows))
    assert clean.count() == 1
    report = cleaning.metrics_report(obs.get)
    assert report["funnel"] == [("drop_incomplete", 3, 2, 1), ("drop_negative_goals", 2, 2, 0),
                                ("drop_future_dates", 2, 1, 1)]
    assert report["null_profile"]["ft_result"] == (1, 100.0 / 3)
