"""Revisions, corrected scores, merged teams, providers that disagree, stored views and more, on small made-up feeds."""

import datetime as dt
import glob
import itertools
import os
import random
from decimal import Decimal

import pytest

from tests.rows import feed_rows, stored_rows
from touchline.operators import aliases, consensus, matches, prediction
from touchline.plans import amendments, warehouse, withdrawal
from touchline.plans.pipeline import MatchPipeline
from touchline.sources.feed import FeedTables


def pipeline(spark, rows):
    """File n is delivered on day n of 2021 by provider p0 (even n) or p1."""
    files = [(n, f"p{n % 2}", dt.datetime(2021, 1, n)) for n in range(1, 10)]
    return MatchPipeline(FeedTables(
        feed_rows(spark, rows), spark.createDataFrame(files, "feed_id bigint, provider string, delivered_at timestamp"),
        spark.createDataFrame([], "division_name string, season_style string")))


def test_withdrawn_lines_are_replaced_once(spark, scratch):
    rows = [{"feed_id": 1}, {"feed_id": 2, "ft_home_goals": 5}, {"feed_id": 3, "home_team": "C"},
            {"feed_id": 4, "home_team": "D"}, {"feed_id": 5, "home_team": "D", "ft_home_goals": 7}]
    p, wh = pipeline(spark, rows), warehouse.Warehouse(spark, f"{scratch}/wh")
    warehouse.load_warehouse(spark, p, wh.root)
    before = {r.match_id for r in wh.table("fact_matches").collect()}
    assert withdrawal.withdraw_provider(p, wh, "p1") == 2
    for _ in range(2):
        got = {r.home_team: (r.feed_id, r.ft_home_goals, r.replaced)
               for r in withdrawal.remaining_matches(wh, p.ranked_files).collect()}
        assert got == {"A": (2, 5, True), "D": (4, 1, False)}
        assert withdrawal.withdraw_provider(p, wh, "p1") == 0
    assert len(before & {r.match_id for r in wh.table("fact_matches").collect()}) == 1


def test_append_after_a_withdrawal_stores_what_is_missing_once(spark, scratch):
    first = [{"feed_id": 1}, {"feed_id": 2, "home_team": "C"}]
    rows = [*first, {"feed_id": 3, "home_team": "D"}, {"feed_id": 4, "ft_home_goals": 5}, {"feed_id": 5}]
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    warehouse.load_warehouse(spark, pipeline(spark, first), wh.root)
    assert withdrawal.withdraw_provider(pipeline(spark, first), wh, "p1") == 1
    counts = []
    for _ in range(2):
        warehouse.load_warehouse(spark, pipeline(spark, rows), wh.root, append=True)
        stored = warehouse.stored_from_tables(wh).collect()
        assert {r.home_team: (r.match_id >> 31, r.ft_home_goals) for r in stored} == {"A": (4, 5), "C": (2, 1), "D": (3, 1)}
        counts.append(spark.read.parquet(wh.path("fact_matches")).count())
    assert len(stored) == 3 and counts[0] == counts[1]


def test_only_changed_seasons_are_written(spark, scratch):
    old = [{"match_date": dt.date(2018, 1, 1)}, {"season": "2017", "home_team": "C"}, {"home_team": "D"}]
    out = f"{scratch}/export"
    warehouse.export_fact_by_season(stored_rows(spark, old), out)
    files = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/*/*.parquet")}
    new = stored_rows(spark, [*old, {"season": "2017", "home_team": "E"}, {"season": "2021"}])
    got = {r.season: tuple(r)[1:] for r in warehouse.refresh_changed_seasons(new, out).collect()}
    assert got == {"2019-20": (2, 2, False), "2017": (1, 2, True), "2021": (0, 1, True)}
    now = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/*/*.parquet")}
    assert {p for p in files if "2019-20" in p} == {p for p in now if "2019-20" in p} and len(set(files) & set(now)) >= 1
    assert sorted(r.match_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4, 5]
    assert not any(r.rewritten for r in warehouse.refresh_changed_seasons(new, out).collect())
    assert now == {p: os.path.getmtime(p) for p in glob.glob(f"{out}/*/*.parquet")}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_all_names_within_two_edits_are_found(spark):
    names = ["", "A", "ab", "Vörnstad SK", "VÖRNSTAD SK", "Vornstad SK", "Vornstad S", "Vronstad SK", "Vrnsad SK", "Lisby FC", "Lisby AC"]
    rows = stored_rows(spark, [{"home_team": n, "away_team": n} for n in names] + [{"home_team": "ab", "away_team": "A"}])
    got = {(r.name_a, r.name_b): r.edits for r in aliases.team_alias_candidates(matches.team_matches(rows)).collect()}
    pairs = {(a, b): distance(a.lower(), b.lower()) for a, b in itertools.combinations(sorted(names), 2)}
    assert got == {pair: edits for pair, edits in pairs.items() if edits <= 2}


def test_result_model_learns_from_ratings(spark):
    rows = stored_rows(spark, [
        {"match_date": dt.date(2019 if i < 180 else 2020, 1 + i % 12, 1 + i % 28), "home_team": f"T{i}",
         "home_elo": Decimal([1900, 1500, 1100][i % 3]) if i % 17 else None, "away_elo": Decimal(1500),
         "ft_result": "HDA"[i % 3]} for i in range(240)])
    found = prediction.result_model(rows)
    assert found.count() == 60
    assert all(abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-9 for r in found.collect())
    assert prediction.mean_log_loss(found, rows).first()[0] < 0.6


def test_corrected_scores_change_the_tables_once(spark, scratch):
    rows = [{"feed_id": 1, "home_elo": 1600.5}, {"feed_id": 1, "home_team": "C"},
            {"feed_id": 2, "ft_home_goals": 0, "ft_away_goals": 4, "ft_result": "A"},
            {"feed_id": 3, "ft_home_goals": 9, "division_name": "EN2"}]  # another division corrects nothing
    p, wh = pipeline(spark, rows), warehouse.Warehouse(spark, f"{scratch}/wh")
    warehouse.load_warehouse(spark, p, wh.root)
    old = {r.match_id: r for r in wh.table("fact_matches").collect()}
    changed = {r.team_name: tuple(r)[3:] for r in amendments.apply_score_corrections(p, wh).collect()}
    assert changed == {"A": (3, 0, 1, -4, 1, 3), "B": (0, 3, -2, 3, 3, 1), "C": (3, 3, 1, 1, 1, 2)}
    new = {r.match_id: r for r in wh.table("fact_matches").collect()}
    assert new.keys() == old.keys()
    for match, row in new.items():
        score = {"ft_home_goals": 0, "ft_away_goals": 4, "ft_result": "A"} if row.home_elo else {}
        assert row.asDict() == old[match].asDict() | score
    path = wh.path("fact_matches")
    assert amendments.apply_score_corrections(p, wh).isEmpty() and wh.path("fact_matches") == path
    warehouse.load_warehouse(spark, p, wh.root, append=True)
    assert wh.table("fact_matches").count() == 2


def test_spellings_of_one_team_are_merged(spark, scratch):
    rows = [{"home_team": "Åby FC"}, {"feed_id": 2, "home_team": "ÅBY FC", "ft_home_goals": 7},
            {"feed_id": 3, "home_team": "ÅBY FC", "match_date": "2020-02-01"}, {"feed_id": 4, "home_team": "Aby FC"},
            {"feed_id": 5, "home_team": "x", "away_team": "X"}]
    p, wh = pipeline(spark, rows), warehouse.Warehouse(spark, f"{scratch}/wh")
    warehouse.load_warehouse(spark, p, wh.root)
    keys = {r.team_name: r.team_key for r in wh.table("dim_team").collect()}
    got = {(r.home_team, r.away_team, str(r.match_date)): (r.feed_id, r.ft_home_goals, r.renamed)
           for r in amendments.merged_matches(p, wh).collect()}
    assert got == {("ÅBY FC", "B", "2020-01-04"): (1, 1, True), ("ÅBY FC", "B", "2020-02-01"): (3, 1, False),
                   ("Aby FC", "B", "2020-01-04"): (4, 1, False), ("X", "X", "2020-01-04"): (5, 1, True)}
    assert {r.team_name: r.team_key for r in wh.table("dim_team").collect()} == {
        t: k for t, k in keys.items() if t not in ("Åby FC", "x")}
    assert amendments.merge_team_spellings(wh) == 0
    warehouse.load_warehouse(spark, p, wh.root, append=True)  # brings the other spellings back
    assert amendments.merge_team_spellings(wh) == 2 and wh.table("fact_matches").count() == 4


def test_a_careless_provider_is_trusted_least(spark):
    rng, rows, files = random.Random(5), [], [(n, "careless" if n == 3 else f"p{n}", dt.datetime(2021, 1, n)) for n in range(1, 5)]
    truth = {f"T{i}": rng.randrange(4) for i in range(150)}
    for team, goals in truth.items():
        for feed, _, _ in files:
            wrong = rng.random() < (0.5 if feed == 3 else 0.05)
            rows.append({"feed_id": feed, "home_team": team, "ft_home_goals": 4 + rng.randrange(4) if wrong else goals,
                         "home_elo": 1500.0 if feed == 1 else None})
    tables = FeedTables(feed_rows(spark, rows), spark.createDataFrame(files, "feed_id bigint, provider string, delivered_at timestamp"),
                        spark.createDataFrame([], "division_name string, season_style string"))
    clean = MatchPipeline(tables).clean
    got = consensus.provider_consensus(clean, tables.feed_files).collect()
    reliability = {name: value for r in got for name, value in r.providers}
    assert min(reliability, key=reliability.get) == "careless" and len(reliability) == 4
    assert {r.detail for r in got} == {"ft_home_goals"}
    likeliest = {r.home_team: int(r.value) for r in got if r.likeliest}
    assert len(likeliest) == len({r.home_team for r in got}) > 50
    assert sum(truth[team] == goals for team, goals in likeliest.items()) >= 0.97 * len(likeliest)
    for team in likeliest:
        assert abs(sum(r.probability for r in got if r.home_team == team) - 1) < 1e-9
    alone = clean.where("feed_id = 1")
    assert consensus.provider_consensus(alone, tables.feed_files).isEmpty()
