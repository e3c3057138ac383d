"""Views on hand-written stored matches (made-up teams)."""

import datetime as dt

from touchline.operators import league, views
from touchline.operators.matches import team_matches
from tests.rows import stored_rows


def _rows(spark, rows):
    stored = stored_rows(spark, rows)
    return stored, team_matches(stored)


def test_self_match_counts_twice_only_in_average(spark):
    stored, tm = _rows(spark, [{"home_team": "S", "away_team": "S", "ft_result": "A", "ft_home_goals": 1,
                                "ft_away_goals": 2}])
    avg = views.avg_goals_per_team(tm).first()
    assert (avg.matches_played, avg.avg_goals_scored, avg.avg_total_goals) == (2, 1.5, 3.0)
    assert views.win_ratio_per_team(tm).first().win_ratio == 1.0


def test_coverage_masks_differ_per_view(spark):
    rows = [{"ft_home_goals": 1, "home_shots": 10, "home_target": 4},
            {"ft_home_goals": 2, "home_shots": 6, "home_target": None},
            {"ft_home_goals": 3, "home_shots": None, "home_target": 5}]
    _, tm = _rows(spark, rows)
    shoot = views.team_shooting_efficiency(tm).filter("team_name = 'A'").first()
    assert (shoot.shooting_accuracy, shoot.matches_with_shot_data, shoot.total_shots, shoot.total_on_target) == \
        (0.4, 1, 16, 9)
    score = views.team_scoring_efficiency(tm).filter("team_name = 'A'").first()
    assert (score.goals_per_shot, score.goals_per_on_target, score.matches_with_shot_data) == (0.188, 0.444, 2)


def test_zero_denominator_and_rounding_tie(spark):
    _, tm = _rows(spark, [{"home_shots": 0, "home_target": 0}])
    s = views.team_shooting_efficiency(tm).filter("team_name = 'A'").first()
    assert (s.shooting_accuracy, s.matches_with_shot_data) == (None, 1)
    _, tm = _rows(spark, [{"home_shots": 2000, "home_target": 1001}])
    assert views.team_shooting_efficiency(tm).filter("team_name = 'A'").first().shooting_accuracy == 0.501


def test_sufficiency_threshold(spark):
    rows = [{"home_team": "P", "match_date": dt.date(2020, 1, 1) + dt.timedelta(days=i), "home_shots": 5,
             "home_target": 2} for i in range(99)]
    rows += [{"home_team": "Q", "match_date": dt.date(2020, 1, 1) + dt.timedelta(days=i), "home_shots": 5,
              "home_target": 2} for i in range(100)]
    _, tm = _rows(spark, rows)
    flags = {r.team_name: r.sufficient_data for r in views.team_shooting_efficiency(tm).collect()}
    assert flags["P"] is False and flags["Q"] is True


def test_aggressiveness_needs_all_three_and_zero_counts(spark):
    rows = [{"home_team": "H", "home_yellow": 1, "home_red": 0, "home_fouls": None},
            {"home_team": "M", "home_yellow": 2, "home_red": 1, "home_fouls": 0}]
    _, tm = _rows(spark, rows)
    out = {r.team_name: r for r in views.team_aggressiveness(tm).collect()}
    assert (out["H"].total_yellow, out["H"].matches_with_card_data, out["H"].aggressiveness_score) == (1, 0, None)
    assert out["M"].aggressiveness_score == 2.0


def test_tiers(spark):
    rows = []
    for team, wins, played in (("T9", 9, 9), ("T5", 5, 10), ("T3", 3, 10), ("T2", 2, 10)):
        for i in range(played):
            rows.append({"home_team": team, "away_team": "Opp", "match_date": dt.date(2020, 1, 1) + dt.timedelta(i),
                         "ft_result": "H" if i < wins else "A"})
    _, tm = _rows(spark, rows)
    tiers = {r.team_name: r.performance_tier for r in views.team_performance_tier(tm).collect()}
    assert (tiers["T9"], tiers["T5"], tiers["T3"], tiers["T2"]) == ("Insufficient Data", "High", "Mid", "Low")
    # Opp wins 20 of its 39 matches, so it is High too.
    breakdown = {r.performance_tier: r.teams for r in league.tier_breakdown(views.team_performance_tier(tm)).collect()}
    assert breakdown == {"Insufficient Data": 1, "High": 2, "Mid": 1, "Low": 1}


def test_running_totals_follow_source_order_on_one_day(spark):
    day = dt.date(2020, 1, 4)
    rows = [{"match_date": day, "ft_result": "D", "ft_home_goals": 0, "ft_away_goals": 0, "away_team": "C"},
            {"match_date": day, "ft_result": "H", "ft_home_goals": 2, "ft_away_goals": 0},
            {"match_date": dt.date(2020, 1, 1), "ft_result": "A", "ft_home_goals": 0, "ft_away_goals": 1,
             "away_team": "D"}]
    _, tm = _rows(spark, rows)
    a = [(r.points_earned, r.cumulative_points, r.cumulative_goals) for r in
         views.team_running_totals(tm).filter("team_name = 'A'").orderBy("cumulative_points").collect()]
    assert a == [(0, 0, 0), (1, 1, 0), (3, 4, 2)]


def test_month_lag_needs_directly_preceding_month(spark):
    rows = [{"match_date": dt.date(2019, 12, 7), "ft_home_goals": 2, "season": "2019-20"},
            {"match_date": dt.date(2020, 1, 4), "ft_home_goals": 3, "season": "2019-20"},
            {"match_date": dt.date(2020, 3, 7), "ft_home_goals": 1, "season": "2019-20"}]
    _, tm = _rows(spark, rows)
    out = [(r.month, r.prev_month_goals, r.mom_diff) for r in
           views.team_mom_goals(tm).filter("team_name = 'A'").orderBy("year", "month").collect()]
    assert out == [(12, None, None), (1, 2, 1), (3, None, None)]


def test_elo_mean_rounds_exactly(spark):
    from decimal import Decimal
    rows = [{"home_elo": Decimal("1000.00")}, {"home_elo": Decimal("1000.01")}]
    _, tm = _rows(spark, rows)
    assert views.team_elo_trend(tm).filter("team_name = 'A'").first().avg_elo == 1000.01
    rows = [{"home_elo": Decimal("0.01"), "match_date": dt.date(2020, 1, i + 1)} for i in range(1)] + \
           [{"home_elo": Decimal("0.00"), "match_date": dt.date(2020, 1, i + 2)} for i in range(2)]
    _, tm = _rows(spark, rows)
    assert views.team_elo_trend(tm).filter("team_name = 'A'").first().avg_elo == 0.0


def test_season_ranking_ties_leave_gaps(spark):
    rows = [{"home_team": t, "away_team": "Z", "ft_result": r, "ft_home_goals": g, "ft_away_goals": 0}
            for t, r, g in (("A", "H", 1), ("B", "H", 1), ("C", "D", 0))]
    _, tm = _rows(spark, rows)
    ranks = {r.team_name: (r.win_rank, r.goal_rank) for r in views.team_season_ranking(tm).collect()}
    assert ranks["A"] == (1, 1) and ranks["B"] == (1, 1) and ranks["C"] == (3, 3)


def test_head_to_head_regardless_of_venue(spark):
    rows = [{"home_team": "B", "away_team": "A", "ft_result": "H", "ft_home_goals": 2, "ft_away_goals": 1},
            {"home_team": "A", "away_team": "B", "ft_result": "D", "ft_home_goals": 0, "ft_away_goals": 0,
             "match_date": dt.date(2020, 2, 1)},
            {"home_team": "A", "away_team": "A", "match_date": dt.date(2020, 3, 1)}]
    stored, _ = _rows(spark, rows)
    (r,) = league.head_to_head_records(stored).collect()
    assert (r.team_a, r.team_b, r.matches, r.team_a_wins, r.team_b_wins, r.draws, r.team_a_goals,
            r.team_b_goals) == ("A", "B", 2, 0, 1, 1, 1, 2)


def test_win_streaks(spark):
    results = ["H", "H", "A", "H", "H", "A", "H", "H"]
    rows = [{"match_date": dt.date(2020, 1, 1) + dt.timedelta(i), "ft_result": r} for i, r in enumerate(results)]
    _, tm = _rows(spark, rows)
    out = {r.team_name: r for r in league.team_win_streaks(tm).collect()}
    assert (out["A"].longest_win_streak, out["A"].streak_start, out["A"].streak_end) == \
        (2, dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    assert (out["B"].longest_win_streak, out["B"].streak_start) == (1, dt.date(2020, 1, 3))
    assert out["B"].matches == 8
