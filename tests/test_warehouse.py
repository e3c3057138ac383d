"""Warehouse loads: table states, idempotence, checks before writing, incremental restarts."""

import os

import pytest
from pyspark.sql import functions as F

from touchline.plans import warehouse
from touchline.plans.pipeline import MatchPipeline
from touchline.sources.feed import FeedTables
from tests.rows import feed_rows


def _pipeline(spark, small_dir):
    return MatchPipeline.from_dir(spark, small_dir)


def _snapshot(wh):
    return {t: sorted(map(tuple, wh.table(t).collect())) for t in warehouse.TABLES}


def test_load_creates_tables_then_skips(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    p = _pipeline(spark, small_dir)
    first = warehouse.load_warehouse(spark, p, root)
    assert first.state_before == "absent" and not first.skipped
    wh = warehouse.Warehouse(spark, root)
    before = _snapshot(wh)
    assert before["fact_matches"] and first.inserted["fact_matches"] == len(before["fact_matches"])
    second = warehouse.load_warehouse(spark, p, root)
    assert second.skipped and _snapshot(wh) == before
    # A load that is skipped does not even open the feed.
    assert warehouse.load_warehouse(spark, MatchPipeline.from_dir(spark, os.path.join(scratch, "no-feed")), root).skipped
    # Appending the same feed again adds and changes nothing.
    third = warehouse.load_warehouse(spark, p, root, append=True)
    assert not third.skipped and _snapshot(wh) == before
    # The views are published by name and read the stored tables.
    assert spark.sql("SELECT count(*) FROM v_team_season_ranking").first()[0] > 0
    assert third.metrics["funnel"][0][1] == spark.read.parquet(f"{small_dir}/match_feed.parquet").count()


def test_join_with_a_missing_table_moves_nothing(spark, scratch):
    missing = warehouse.Warehouse(spark, os.path.join(scratch, "wh")).table("dim_team")
    rest = spark.range(9).join(missing, F.col("id") == F.col("team_key"), "left_anti")
    assert "Join" not in rest._jdf.queryExecution().optimizedPlan().toString() and rest.count() == 9


def test_partial_table_set_is_refused(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    spark.createDataFrame([], warehouse.SCHEMAS["dim_team"]).write.parquet(os.path.join(root, "dim_team"))
    with pytest.raises(warehouse.PartialWarehouseError):
        warehouse.load_warehouse(spark, _pipeline(spark, small_dir), root)


def test_empty_tables_are_loaded(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    wh = warehouse.Warehouse(spark, root)
    wh.create()
    assert wh.state() == "empty"
    result = warehouse.load_warehouse(spark, _pipeline(spark, small_dir), root)
    assert result.state_before == "empty" and wh.state() == "loaded"


def test_limit_violation_fails_before_any_write(spark, small_dir, scratch):
    # A made-up division code one character too long.
    rows = feed_rows(spark, [{}, {"division_name": "LONG5", "home_team": "C", "away_team": "D"}])
    tables = FeedTables(rows, spark.read.parquet(f"{small_dir}/feed_files.parquet").limit(0).unionByName(
        spark.createDataFrame([(1, "f", "p", None, 3)], "feed_id bigint, file_name string, provider string, "
                              "delivered_at timestamp, n_lines int").withColumn(
            "delivered_at", F.current_timestamp())), spark.read.parquet(f"{small_dir}/league_register.parquet"))
    root = os.path.join(scratch, "wh")
    with pytest.raises(warehouse.LoadCheckError):
        warehouse.load_warehouse(spark, MatchPipeline(tables), root)
    wh = warehouse.Warehouse(spark, root)
    assert all(wh.table(t).isEmpty() for t in warehouse.TABLES)


def test_stored_tables_round_trip_to_names(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    p = _pipeline(spark, small_dir)
    warehouse.load_warehouse(spark, p, root)
    cols = ["match_id", "match_date", "season", "division_name", "home_team", "away_team", "ft_result"]
    back = sorted(map(tuple, warehouse.stored_from_tables(warehouse.Warehouse(spark, root)).select(*cols).collect()))
    direct = sorted(map(tuple, p.stored.select(*cols).collect()))
    assert back == direct


def test_export_by_season_overwrites(spark, small_dir, scratch):
    p = _pipeline(spark, small_dir)
    out = os.path.join(scratch, "by-season")
    first = sorted(map(tuple, warehouse.export_fact_by_season(p.stored, out).collect()))
    second = sorted(map(tuple, warehouse.export_fact_by_season(p.stored, out).collect()))
    assert first == second
    assert sum(n for _, n in first) == p.stored.count()
    assert any(d.startswith("season=") for d in os.listdir(out))


def _made_up_feed(spark, small_dir, rows):
    files = spark.createDataFrame([(1, "f", "p", None, 3)], spark.read.parquet(f"{small_dir}/feed_files.parquet").schema)
    files = files.withColumn("delivered_at", F.current_timestamp())
    return MatchPipeline(FeedTables(feed_rows(spark, rows), files, spark.read.parquet(f"{small_dir}/league_register.parquet")))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_excessive_rating_refuses_the_load_and_leaves_no_table(spark, small_dir, scratch, ansi):
    root = os.path.join(scratch, "wh")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(warehouse.LoadCheckError):
            warehouse.load_warehouse(spark, _made_up_feed(spark, small_dir, [{"home_elo": 100000.0}]), root)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert warehouse.Warehouse(spark, root).state() == "absent"


def test_appending_fills_the_calendar_and_a_new_session_opens_the_warehouse(spark, small_dir, scratch):
    root = os.path.join(scratch, "wh")
    yesterday = str(spark.sql("SELECT current_date() - 1").first()[0])
    tomorrow = str(spark.sql("SELECT current_date() + 1").first()[0])
    warehouse.load_warehouse(spark, _made_up_feed(spark, small_dir, [{"match_date": "2026-11-04"}]), root)
    warehouse.load_warehouse(spark, _made_up_feed(
        spark, small_dir, [{"match_date": yesterday}, {"match_date": tomorrow}]), root, append=True)
    wh = warehouse.Warehouse(spark, root)
    assert wh.table("fact_matches").count() == 2  # the match of tomorrow is dropped
    days = wh.table("dim_date").agg(F.count("*"), F.datediff(F.max("full_date"), F.min("full_date")) + 1).first()
    assert days[0] == days[1]
    other = spark.newSession()
    names = warehouse.open_warehouse(other, root)
    assert len(names) == 16 and other.sql("SELECT * FROM v_team_season_ranking").count() > 0
    with pytest.raises(warehouse.PartialWarehouseError):
        warehouse.open_warehouse(other, os.path.join(scratch, "nowhere"))
