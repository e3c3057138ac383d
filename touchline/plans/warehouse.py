"""The warehouse: four Parquet tables under one root folder, loaded idempotently.

Tables: dim_team, dim_date, dim_division and fact_matches. A load creates them
when none exists, refuses a partial set, skips when all four hold rows (unless
asked to append), checks keys and column limits before writing anything,
writes the dimensions and then the fact, and publishes the twelve views.
Inserts are insert-if-absent: rows whose natural key is already stored are
skipped, and new keys continue after the largest stored key. One writer at a
time per root.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import date_key
from touchline.functions.ordering import dense_number
from touchline.operators import cleaning, dimensions, views
from touchline.operators.dimensions import MAX_DIVISION_NAME, MAX_TEAM_NAME, RATING_LIMIT
from touchline.operators.matches import (STORED_COLUMNS, STORED_MATCHES_CTES, stored_matches, team_matches,
                                         with_row_id, with_season_style)
from touchline.plans.pipeline import MatchPipeline
from touchline.session import hadoop_path, materialize, temporary_stages, work_dir
from touchline.sources.feed import MEASURE_COLUMNS, RATING_COLUMNS

log = logging.getLogger(__name__)


@contextmanager
def _stage(label: str):
    """Log how long a load stage took."""
    start = time.time()
    yield
    log.info("%s took %.2fs", label, time.time() - start)

TABLES = ("dim_team", "dim_date", "dim_division", "fact_matches")
# Folder of the load's report tables, next to the warehouse tables.
REPORTS = "_reports"
# Fact rows that no longer count, next to the warehouse tables.
WITHDRAWN = "_withdrawn"
# Files whose lines are left out of later loads, next to the warehouse tables.
WITHDRAWN_FILES = "_withdrawn_files"

SCHEMAS = {
    "dim_team": "team_key int, team_name string",
    "dim_date": "date_key int, full_date date, month int, quarter int",
    "dim_division": "division_key int, division_name string, season_style string",
    "fact_matches": ", ".join(
        ["match_id bigint", "date_key int", "season string", "division_key int", "home_team_key int",
         "away_team_key int", "ft_home_goals int", "ft_away_goals int", "ft_result string"]
        + [f"{c} {'decimal(7,2)' if c in RATING_COLUMNS else 'string' if c == 'ht_result' else 'int'}"
           for c in MEASURE_COLUMNS if c not in ("ft_home_goals", "ft_away_goals", "ft_result")]),
}


class PartialWarehouseError(RuntimeError):
    """Some, but not all, of the four tables exist."""


class LoadCheckError(ValueError):
    """Unmapped keys or column limit violations were found before writing."""


@dataclass
class LoadResult:
    state_before: str
    skipped: bool
    inserted: dict[str, int] = field(default_factory=dict)
    metrics: dict = field(default_factory=dict)


class Warehouse:
    """Parquet tables under `root`, one folder each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """The folder of a table: of its newest complete version, if it was ever replaced."""
        versions = self._versions(name, "/_SUCCESS") if name in TABLES else []
        return f"{self.root}/{name}" + (f".{max(versions)}" if versions else "")

    def _versions(self, name: str, file: str = "") -> list[int]:
        """Numbers of the versions written by `replace` that hold `file`."""
        pattern, fs = hadoop_path(self.spark, f"{self.root}/{name}.*{file}")
        found = [f.getPath().getParent() if file else f.getPath() for f in fs.globStatus(pattern) or []]
        return [int(folder.getName().rsplit(".", 1)[1]) for folder in found]

    def replace(self, name: str, df: DataFrame) -> None:
        """Write a new version of a table, which counts from the moment it is complete. Older ones stay for their readers."""
        version = max(self._versions(name), default=0) + 1
        self._typed(name, df).write.parquet(f"{self.root}/{name}.{version}")

    def exists(self, name: str) -> bool:
        """Whether the table folder exists (asked of the folder's Hadoop file system)."""
        path = self.path(name)
        jvm = getattr(self.spark.sparkContext, "_jvm", None)
        if jvm is not None:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            return bool(fs.exists(hpath))
        try:
            self.spark.read.schema(SCHEMAS.get(name, "x int")).parquet(path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def table(self, name: str) -> DataFrame:
        """The stored table without withdrawn rows; no rows if it does not exist yet."""
        if not self.exists(name):
            # The limit tells Spark that it is empty, else a join with it would shuffle the other side.
            return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if name == "fact_matches" and self.exists(WITHDRAWN):
            gone = self.spark.read.schema("match_id bigint").parquet(self.path(WITHDRAWN))
            rows = rows.join(gone, "match_id", "left_anti")
        return rows

    def state(self) -> str:
        """'absent', 'partial', 'empty' (all exist, one or more empty) or 'loaded'."""
        present = [t for t in TABLES if self.exists(t)]
        if not present:
            return "absent"
        if len(present) < len(TABLES):
            missing = [t for t in TABLES if t not in present]
            raise PartialWarehouseError(f"warehouse {self.root} is partial: present {present}, missing {missing}")
        with ThreadPoolExecutor(len(TABLES)) as pool:
            return "empty" if any(pool.map(lambda t: self.table(t).isEmpty(), TABLES)) else "loaded"

    def create(self) -> None:
        for name in TABLES:
            if not self.exists(name):
                self.spark.createDataFrame([], SCHEMAS[name]).write.mode("append").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        self._typed(name, df).write.mode("append").parquet(self.path(name))

    def _typed(self, name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.spark.createDataFrame([], SCHEMAS[name]).schema])


def check_limits(clean: DataFrame) -> dict[str, int]:
    """Limit violation counts over clean rows, before any value is cast to its stored type."""
    return clean.agg(
        F.count_if((F.length("home_team") > MAX_TEAM_NAME) | (F.length("away_team") > MAX_TEAM_NAME))
        .alias("long_team_names"),
        F.count_if(F.greatest(*[F.abs(F.col(c)) for c in RATING_COLUMNS]) >= RATING_LIMIT)
        .alias("ratings_out_of_range"),
        F.count_if(F.length("division_name") > MAX_DIVISION_NAME).alias("long_division_codes")).first().asDict()


def _new_keys(candidates: DataFrame, stored_dim: DataFrame, key: str, name: str, order_col: str) -> DataFrame:
    """Candidates whose name is not stored yet, keyed after the stored maximum."""
    start = stored_dim.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] + 1
    fresh = candidates.join(stored_dim.select(name), name, "left_anti")
    return dense_number(fresh, [order_col], F.col(order_col), key, start=start, key_type="int")


def missing_days(dates: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """dim_date rows to add so that every day from the first to the last of both tables' dates is there."""
    span = (dates.select("date_key").unionByName(stored_dates.select("date_key"))
            .agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")))
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.to_date(F.col("lo").cast("string"), "yyyyMMdd"), F.to_date(F.col("hi").cast("string"), "yyyyMMdd"),
        F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return (days.select(date_key("full_date").alias("date_key"), "full_date",
                        F.month("full_date").alias("month"), F.quarter("full_date").alias("quarter"))
            .join(stored_dates.select("date_key"), "date_key", "left_anti"))


def open_warehouse(spark: SparkSession, root: str) -> dict[str, str]:
    """Make a loaded warehouse's tables and views known by name; return each name with its kind."""
    wh = Warehouse(spark, root)
    missing = [t for t in TABLES if not wh.exists(t)]
    if missing:
        raise PartialWarehouseError(f"no warehouse at {root}: missing {missing}")
    for name in TABLES:
        wh.table(name).createOrReplaceTempView(name)
    publish_views(spark, stored_from_tables(wh))
    return {t: "table" for t in TABLES} | {v: "view" for v in views.VIEW_NAMES}


def load_warehouse(spark: SparkSession, pipeline: MatchPipeline, root: str, append: bool = False) -> LoadResult:
    """Clean the feed and load the star schema under `root`; see the module docstring."""
    with temporary_stages(spark):
        return _load(spark, pipeline, Warehouse(spark, root), append)


def _load(spark: SparkSession, pipeline: MatchPipeline, wh: Warehouse, append: bool) -> LoadResult:
    state = wh.state()
    if state == "loaded" and not append:
        log.info("warehouse %s already loaded; skipping the load", wh.root)
        publish_views(spark, stored_from_tables(wh))
        return LoadResult(state, skipped=True)

    feed = pipeline.ordered_feed
    if wh.exists(WITHDRAWN_FILES):
        # Else a withdrawn line could be a match's first one, and keep out the line that is to be stored.
        feed = feed.join(spark.read.schema("feed_id bigint").parquet(wh.path(WITHDRAWN_FILES)), "feed_id", "left_anti")
    observed, observation = cleaning.clean_with_metrics(feed, pipeline.as_of, pipeline.repairs)
    with _stage("clean rows"):
        clean = materialize(with_row_id(observed), "clean")
    metrics = cleaning.metrics_report(observation.get)
    limits = check_limits(clean)
    if any(limits.values()):
        raise LoadCheckError(f"load refused before writing: limits {limits}")
    with _stage("stored matches"):
        stored = stored_matches(clean, pipeline.tables.league_register).transform(materialize)
    log.info("null profile: %s", metrics["null_profile"])
    log.info("cleaning funnel: %s", metrics["funnel"])

    # Dimensions: candidates from this feed, then only names not stored yet.
    with _stage("new teams"):
        team_firsts = dimensions.first_appearance_of_teams(stored)
        new_teams = _new_keys(team_firsts, wh.table("dim_team"), "team_key", "team_name", "first_pos").select(
            "team_key", "team_name").transform(materialize)
    with _stage("new divisions"):
        division_firsts = clean.groupBy("division_name").agg(F.min("src_pos").alias("first_pos"))
        keyed = _new_keys(division_firsts, wh.table("dim_division"), "division_key", "division_name", "first_pos")
        new_divisions = (with_season_style(keyed, pipeline.tables.league_register)
                         .select("division_key", "division_name", "season_style")).transform(materialize)
    new_dates = missing_days(stored.select(date_key("match_date").alias("date_key")), wh.table("dim_date"))

    with _stage("new fact rows"):
        all_teams = wh.table("dim_team").unionByName(new_teams)
        all_divisions = wh.table("dim_division").unionByName(new_divisions)
        fact = dimensions.fact_matches(stored, all_teams, all_divisions)
        new_fact = fact.join(wh.table("fact_matches").select("date_key", "home_team_key", "away_team_key"),
                             ["date_key", "home_team_key", "away_team_key"], "left_anti").transform(materialize)

    # Checks before any write.
    with _stage("checks"):
        unmapped = new_fact.agg(F.count_if(F.col("home_team_key").isNull() | F.col("away_team_key").isNull()
                                           | F.col("division_key").isNull()).alias("n")).first()["n"]
    if unmapped:
        raise LoadCheckError(f"load refused before writing: unmapped rows {unmapped}")

    inserted = {}
    new_dates = materialize(new_dates, "new-dates")
    with _stage("writes"):
        wh.create()
        for name, df in (("dim_team", new_teams), ("dim_division", new_divisions), ("dim_date", new_dates),
                         ("fact_matches", new_fact)):
            inserted[name] = df.count()
            wh.append(name, df)
    log.info("rows inserted: %s", inserted)
    with _stage("non-ASCII name report"):
        report = wh.path(f"{REPORTS}/non_ascii_teams")
        cleaning.non_ascii_teams(pipeline.tables.match_feed, pipeline.repairs).write.mode("overwrite").parquet(report)
        log.warning("team names with non-ASCII characters: %d (listed in %s)",
                    spark.read.parquet(report).count(), report)
    publish_views(spark, stored_from_tables(wh))
    return LoadResult(state, skipped=False, inserted=inserted, metrics=metrics)


def stored_from_tables(wh: Warehouse) -> DataFrame:
    """Stored matches in name form, read back from the four tables.

    match_id follows source order, so it stands in for the source position.
    """
    with ThreadPoolExecutor(len(TABLES)) as pool:
        tables = dict(zip(TABLES, pool.map(wh.table, TABLES)))
    teams = tables["dim_team"]
    home = teams.select(F.col("team_key").alias("home_team_key"), F.col("team_name").alias("home_team"))
    away = teams.select(F.col("team_key").alias("away_team_key"), F.col("team_name").alias("away_team"))
    divisions = tables["dim_division"].select("division_key", "division_name")
    dates = tables["dim_date"].select("date_key", F.col("full_date").alias("match_date"))
    fact = tables["fact_matches"]
    named = (fact.join(dates, "date_key").join(divisions, "division_key")
             .join(home, "home_team_key").join(away, "away_team_key"))
    return named.select(*STORED_COLUMNS, F.col("match_id").alias("src_pos"))


def named_views(stored: DataFrame) -> dict[str, DataFrame]:
    """The twelve views over stored matches read back from the tables."""
    return views.all_views(stored, team_matches(stored))


def publish_views(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """Register the twelve views as temporary views, replacing older ones; return their names."""
    published = named_views(stored)
    for name, df in published.items():
        df.createOrReplaceTempView(name)
    return spark.createDataFrame([(n,) for n in published], "view_name string")


def export_fact_by_season(stored: DataFrame, out_dir: str) -> DataFrame:
    """Write stored matches under out_dir/season=<season>/, replacing earlier content.

    Returns the rows per season as read back from the written folder.
    """
    # Small seasons share a task each; large ones are split over several.
    stored.select(*STORED_COLUMNS).hint("rebalance", "season").write.mode("overwrite").partitionBy("season").parquet(out_dir)
    return rows_by_season(read_export(stored, out_dir))


def read_export(stored: DataFrame, out_dir: str) -> DataFrame:
    """The exported matches, with the column types of `stored`; else all-number seasons would turn to integers."""
    return stored.sparkSession.read.schema(stored.select(*STORED_COLUMNS).schema).parquet(out_dir)


def rows_by_season(rows: DataFrame) -> DataFrame:
    return rows.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))


def refresh_changed_seasons(stored: DataFrame, out_dir: str) -> DataFrame:
    """Bring a season export up to date, writing only the seasons to which matches were added.

    Loads only ever add matches, so a season has changed if it has more of them than its export.
    Returns rows_before, rows_after and rewritten per season. A refresh without new matches writes nothing.
    """
    before = materialize(rows_by_season(read_export(stored, out_dir)).withColumnRenamed("rows", "rows_before"), "exported")
    seasons = materialize(
        rows_by_season(stored).withColumnRenamed("rows", "rows_after").join(before, "season", "left")
        .select("season", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after")
        .withColumn("rewritten", F.col("rows_after") != F.col("rows_before")), "seasons")
    changed = seasons.where("rewritten").select("season")
    if not changed.isEmpty():
        (stored.select(*STORED_COLUMNS).join(changed, "season", "left_semi").select(*STORED_COLUMNS).hint("rebalance", "season")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(out_dir))
    return seasons


def fresh_root(spark: SparkSession, prefix: str) -> str:
    """A new folder name under the session's shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PUBLISH_VIEWS_SQL = "SELECT unnest([" + ", ".join(f"'{n}'" for n in views.VIEW_NAMES) + "]) AS view_name"

EXPORT_FACT_BY_SEASON_SQL = f"WITH {STORED_MATCHES_CTES}\nSELECT season, count(*) AS rows FROM stored GROUP BY season"

INCREMENTAL_LOAD_SQL = f"""WITH {STORED_MATCHES_CTES}
SELECT match_id, match_date, home_team, away_team, division_name, season, ft_home_goals, ft_away_goals,
  ft_result, feed_id, line_no FROM stored"""

#: Files delivered before this time are loaded first, the others added later.
FIRST_LOAD = "2020-01-01T00:00:00Z"

REFRESH_CHANGED_SEASONS_SQL = f"""WITH {STORED_MATCHES_CTES},
early AS (SELECT DISTINCT match_date, home_team, away_team FROM clean WHERE delivered_at < TIMESTAMP '2020-01-01')
SELECT season, count(e.match_date) AS rows_before, count(*) AS rows_after, count(*) > count(e.match_date) AS rewritten
FROM stored s LEFT JOIN early e USING (match_date, home_team, away_team) GROUP BY season"""
