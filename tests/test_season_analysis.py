"""Ratings from results, title odds, chains of wins, rating levels and crowded schedules against plain searches on small seasons."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest

from tests.rows import stored_rows
from touchline.operators import chains, league, shifts
from touchline.operators.matches import team_matches


def season(spark, seed, teams=7, matches=30):
    rng = random.Random(seed)
    rows = []
    for division in ("EN1", "GE1"):
        for _ in range(matches):
            home, away = rng.sample("ABCDEFGHIJ"[:teams], 2)
            rows.append({"division_name": division, "home_team": home, "away_team": away, "ft_result": rng.choice("HHDA"),
                         "match_date": dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(100))})
    rows.append({"division_name": "EN1", "home_team": "Z", "away_team": "A", "ft_result": "A"})  # never wins
    # Left out of ratings and chains: a team against itself, and an unknown result.
    rows += [{"home_team": "A", "away_team": "A"}, {"home_team": "A", "away_team": "B", "ft_result": "X"}]
    return rows, stored_rows(spark, rows)


def plain_ratings(matches):
    """Each team in turn gets the rating that explains its score, until nothing moves."""
    rating = dict.fromkeys({t for m in matches for t in m[:2]}, 1500.0)
    for _ in range(3000):
        for team in rating:
            games = [(b, s) for a, b, s in matches if a == team] + [(a, 1 - s) for a, b, s in matches if b == team]
            wins = [1 / (1 + 10 ** ((other - rating[team]) / 400)) for other in [1500, 1500, *(rating[o] for o, _ in games)]]
            rating[team] += 400 * (1 + sum(s for _, s in games) - sum(wins)) / np.log(10) / sum(w * (1 - w) for w in wins) / 2
    return rating


def test_chains_equal_breadth_first_search(spark):
    rows, stored = season(spark, 2, teams=10, matches=24)
    standings = league.season_standings(team_matches(stored))
    position = {(r.division_name, r.team_name): r.position for r in standings.collect()}
    beat = {(r["division_name"], *((r["home_team"], r["away_team"]) if r["ft_result"] == "H" else (r["away_team"], r["home_team"])))
            for r in rows[:-2] if r["ft_result"] in "HA"}
    links = {team: 0 for team, place in position.items() if place == 1}
    for step in range(1, 20):
        for division, winner, loser in beat:
            if links.get((division, loser)) == step - 1:
                links.setdefault((division, winner), step)
    got = chains.winning_chains(stored, standings).collect()
    assert {(r.division_name, r.team_name): r.links for r in got} == {team: links.get(team) for team in position}
    assert max(links.values()) >= 2 and None in {r.links for r in got}
    for r in got:
        if r.chain is not None:
            assert r.chain[0] == r.team_name and position[r.division_name, r.chain[-1]] == 1 and len(set(r.chain)) == r.links + 1
            assert all((r.division_name, a, b) in beat for a, b in zip(r.chain, r.chain[1:]))


def test_levels_equal_every_way_to_cut():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 9)
        values = np.array([rng.choice([1500, 1600, 1700]) + rng.randrange(20) for _ in range(n)], float)
        options = []
        for cuts in itertools.chain(*(itertools.combinations(range(1, n), k) for k in range(n))):
            parts = np.split(values, cuts)
            cost = sum(((p - p.mean()) ** 2).sum() + 5000 for p in parts)
            options.append((round(cost, 4), len(parts), [-c for c in cuts]))
        assert shifts.cut_levels(values, 5000) == [0, *(-c for c in min(options)[2])]


def test_planted_jumps_are_found(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = [("Still", m, 1500.0) for m in months] + [("Risen", m, 1500.0 + 200 * (i >= 10)) for i, m in enumerate(months)]
    got = shifts.rating_shifts(spark.createDataFrame(rows, "team_name string, month date, avg_elo double")).collect()
    assert [tuple(r) for r in got] == [("Risen", months[10], 1500.0, 1700.0)]
