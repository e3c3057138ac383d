"""Form guide, rating changes and ranks against plain Python over made-up matches."""

import random

import pytest

from touchline.functions.ordering import competition_rank
from touchline.operators import matches, views
from tests.rows import feed_rows


@pytest.fixture(scope="module")
def sides(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(120):  # four teams, a few days, so many share a day; some play themselves
        home, away = rng.choice("ABCD"), rng.choice("ABCD")
        lines.append({"match_date": f"2020-01-{rng.randint(1, 12):02d}", "home_team": home, "away_team": away,
                      "home_elo": rng.choice([None, 1500.0 + rng.randint(0, 99)]),
                      "away_elo": rng.choice([None, float("nan"), 1400.25]),
                      "ft_result": rng.choice("HDA"), "ft_home_goals": rng.randint(0, 3)})
    from touchline.operators.cleaning import clean_matches
    from pyspark.sql import functions as F
    clean = (clean_matches(feed_rows(spark, lines)).withColumn("src_pos", F.col("line_no").cast("long"))
             .withColumn("delivered_at", F.lit(None).cast("timestamp")))
    register = spark.createDataFrame([], "division_name string, season_style string")
    return matches.team_matches(matches.stored_matches(clean, register)).cache()


def _by_team(sides):
    rows = sorted((r for r in sides.collect() if r.is_home or not r.is_self_match),
                  key=lambda r: (r.match_date, r.src_pos))
    return {t: [r for r in rows if r.team_name == t] for t in "ABCD"}


def test_running_totals_with_several_matches_a_day(sides):
    expected = []
    for team, rows in _by_team(sides).items():
        for i, r in enumerate(rows):
            expected.append((r.match_date, team, sum(x.points for x in rows[:i + 1]), sum(x.goals_for for x in rows[:i + 1])))
    got = [(r.full_date, r.team_name, r.cumulative_points, r.cumulative_goals)
           for r in views.team_running_totals(sides).collect()]
    assert sorted(got) == sorted(expected)


def test_ranks_share_ties_in_a_large_group(spark):
    df = spark.range(5000).selectExpr("'EN1' AS d", "id", "id % 7 AS a", "id % 3 AS b")
    got = {(r.a, r.b): r.position for r in competition_rank(df, ["d"], ["a", "b"], "position").collect()}
    scores = [(i % 7, i % 3) for i in range(5000)]
    assert got == {s: 1 + sum(x > s for x in scores) for s in set(scores)}
