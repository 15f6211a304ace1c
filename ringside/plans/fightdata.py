"""The fight analytics dataflow over one data folder.

Each property is a lazy DataFrame built from the ones before it; nothing runs
until an action. Building several outputs from one :class:`FightData` shares
the same plan fragments, which Spark can reuse within a query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import appearances as ap
from ringside.operators import features as ft
from ringside.operators import history as hi
from ringside.operators import ingest as ig
from ringside.session import stored
from ringside.sources.tables import read_table


class FightData:
    """Clean tables and derived per-fight measures of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: str = "2021-01-01"):
        self.spark = spark
        self.data_dir = data_dir
        self.cutoff = cutoff

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_fights(self) -> DataFrame:
        return self.table("fights")

    @cached_property
    def raw_rounds(self) -> DataFrame:
        return self.table("rounds")

    @cached_property
    def raw_fighters(self) -> DataFrame:
        return self.table("fighters")

    @cached_property
    def fights(self) -> DataFrame:
        """Clean fights: one current row per fight, stored once.

        Most outputs read the clean fights in several branches (appearances,
        round validation, labels, profiles). Storing them as a Parquet table in
        the shared folder runs the deduplication window once instead of once
        per branch, and each branch still reads only the columns it needs.
        """
        return stored(ig.clean_fights(self.raw_fights), "clean-fights")

    @cached_property
    def rounds(self) -> DataFrame:
        """Clean rounds: latest scrape of each fighter's round of a clean fight."""
        return ig.clean_rounds(self.raw_rounds, self.fights)

    @cached_property
    def profiles(self) -> DataFrame:
        """Fighter dimension: latest normalised profile per fighter."""
        return ig.merge_profiles(None, self.raw_fighters)

    @cached_property
    def appearances(self) -> DataFrame:
        return ap.fighter_appearances(self.fights)

    @cached_property
    def totals(self) -> DataFrame:
        return ap.fight_totals(self.rounds)

    @cached_property
    def stats(self) -> DataFrame:
        return ap.attach_fight_stats(self.appearances, self.totals)

    def stats_of(self, fighter_ids: list[str]) -> DataFrame:
        """``stats`` of these fighters' fights alone, from the rounds of those fights."""
        fights = self.fights.where(F.col("fighter1_id").isin(fighter_ids) | F.col("fighter2_id").isin(fighter_ids))
        raw = self.raw_rounds.join(F.broadcast(fights.select("fight_id")), "fight_id", "left_semi")
        rounds = ig.clean_rounds(raw, fights)
        return ap.attach_fight_stats(ap.fighter_appearances(fights), ap.fight_totals(rounds))

    @cached_property
    def measures(self) -> DataFrame:
        """Pre-fight record, rates, form and layoff of every appearance."""
        return hi.prior_measures(self.stats)

    @cached_property
    def corners(self) -> DataFrame:
        return ft.corner_measures(self.measures)

    @cached_property
    def profiled(self) -> DataFrame:
        return ap.attach_profiles(self.fights, self.profiles)

    @cached_property
    def frame(self) -> DataFrame:
        return ft.fight_frame(self.profiled, self.corners)

    @cached_property
    def labels(self) -> DataFrame:
        return ft.label_outcome(self.fights)

    @cached_property
    def matchups(self) -> DataFrame:
        return ft.matchup_features(self.frame)

    @cached_property
    def split_matchups(self) -> DataFrame:
        return ft.temporal_split(self.matchups, self.cutoff)

    @cached_property
    def model_input(self) -> DataFrame:
        """``split_matchups`` stored once in the checkpoint folder.

        Fitting reads its input many times (fill values, scaling, categories,
        each model, each fold). Storing it cuts the long ingest-to-features
        lineage, so every read is a scan and a lost executor never re-runs
        the whole feature pipeline.
        """
        return self.split_matchups.checkpoint(eager=True)
