"""Physical plan checks: what Catalyst is expected to do with the jobs."""

import pytest

from touchline import jobs
from touchline.operators.matches import stored_matches
from touchline.plans.pipeline import MatchPipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


VIEW_JOBS = ["avg_goals_per_team", "win_ratio_per_team", "division_stats", "team_elo_trend",
             "team_shooting_efficiency", "team_aggressiveness", "team_scoring_efficiency", "team_goal_difference",
             "team_season_ranking", "team_mom_goals", "team_performance_tier", "season_standings",
             "head_to_head_records", "team_profile", "league_kpis"]


@pytest.mark.parametrize("name", VIEW_JOBS)
def test_views_stay_on_the_jvm_without_nested_loops(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dedup_is_a_group_limit_on_both_sides_of_the_shuffle(spark, small_dir):
    plan = _plan(jobs.division_stats(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_first_lines_of_written_rows_are_kept_without_moving_whole_rows(spark, small_dir):
    staged = MatchPipeline.from_dir(spark, small_dir, "2025-12-31").staged()
    plan = _plan(stored_matches(staged.clean, staged.tables.league_register))
    assert "WindowGroupLimit" not in plan and "Sort [match_date" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["team_matches", "team_profile"])
def test_jobs_on_all_matches_never_sort_whole_lines(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "WindowGroupLimit" not in plan and "Sort [match_date" not in plan


@pytest.mark.parametrize("name", ["team_win_streaks", "conflicting_duplicates", "result_model"])
def test_jobs_that_use_rows_several_times_write_them_once(spark, small_dir, name):
    assert "match_feed" not in _plan(getattr(jobs, name)(spark, small_dir))


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.team_goal_difference(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "match_feed" in line][0]
    assert "home_shots" not in scan and "home_corners" not in scan


@pytest.mark.parametrize("name", ["team_running_totals", "team_win_streaks", "fact_matches", "dim_team"])
def test_single_partition_exchanges_carry_only_small_aggregates(spark, small_dir, name):
    lines = _plan(getattr(jobs, name)(spark, small_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            # Per-bucket counts, or first appearances per division code (a fixed, small set).
            assert "HashAggregate(keys=[__bucket" in below or "HashAggregate(keys=[division_name" in below, below


def test_shortened_names_are_never_sent_to_every_task(spark, small_dir):
    assert "BroadcastHashJoin" not in _plan(jobs.team_alias_candidates(spark, small_dir))


def test_next_rating_moves_the_matches_once_and_scans_them_once(spark, small_dir):
    plan = _plan(jobs.rating_change_per_match(spark, small_dir))
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(moved) <= 3 and "unboundedfollowing" not in plan.lower()
