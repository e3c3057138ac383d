"""The lazy chain from feed tables to stored matches and team rows.

Nothing here runs until an action: each property is a DataFrame built once per
pipeline, so jobs that need several of them share one logical plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import cleaning, matches
from touchline.session import materialize
from touchline.sources.feed import FeedTables, with_source_position


class MatchPipeline:
    """Feed tables -> ordered feed -> clean rows -> stored matches -> team rows."""

    def __init__(self, tables: FeedTables, as_of=None,
                 repairs: Mapping[str, str] | None = None):
        self.tables = tables
        self.as_of = as_of
        self.repairs = repairs

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, as_of=None,
                 repairs: Mapping[str, str] | None = None, with_row_uid: bool = False) -> "MatchPipeline":
        return cls(FeedTables.from_dir(spark, base_dir, with_row_uid), as_of, repairs)

    @cached_property
    def ranked_files(self) -> DataFrame:
        return self.tables.ranked_files()

    @cached_property
    def ordered_feed(self) -> DataFrame:
        """match_feed with delivered_at and src_pos."""
        return with_source_position(self.tables.match_feed, self.ranked_files)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean rows in source order (with delivered_at and src_pos)."""
        return cleaning.clean_matches(self.ordered_feed, self.as_of, self.repairs)

    @cached_property
    def stored(self) -> DataFrame:
        """Stored matches in name form, with lineage columns."""
        return matches.stored_matches(self.clean, self.tables.league_register)

    @cached_property
    def team_rows(self) -> DataFrame:
        return matches.team_matches(self.stored)

    def written(self) -> "MatchPipeline":
        """A pipeline whose clean rows are written once and read back.

        The first line of each match is then kept in place, so jobs that need most columns
        of all matches do not sort and shuffle whole lines.
        """
        return self._with_tables_of(WrittenPipeline)

    def staged(self) -> "MatchPipeline":
        """A pipeline whose clean rows and stored matches are written once and read back.

        For jobs that use them several times: each table is written on first
        use, and later uses read it instead of cleaning and deduplicating the
        feed again.
        """
        return self._with_tables_of(StagedPipeline)

    def _with_tables_of(self, kind: type["MatchPipeline"]) -> "MatchPipeline":
        out = kind(self.tables, self.as_of, self.repairs)
        out.__dict__["ranked_files"] = self.ranked_files
        return out


class WrittenPipeline(MatchPipeline):
    """MatchPipeline that writes clean rows to the work folder on first use."""

    @cached_property
    def clean(self) -> DataFrame:
        return materialize(matches.with_row_id(cleaning.clean_matches(self.ordered_feed, self.as_of, self.repairs)), "clean")


class StagedPipeline(WrittenPipeline):
    """WrittenPipeline that writes stored matches too."""

    @cached_property
    def stored(self) -> DataFrame:
        return materialize(matches.stored_matches(self.clean, self.tables.league_register), "stored")
