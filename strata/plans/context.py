"""Shared inputs of one job run: landed tables and the frames derived from them.

Frames are built lazily and reused within a run, so a job that needs the move
sequence and the round rollup plans them once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators import games, moves, pieces, rounds, search
from strata.sources.sinks import stage_table
from strata.sources.tables import read_table
from strata.sources.workspace import run_folder


class Telemetry:
    """Game-log inputs and their derived frames for one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._raw = raw

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.table("game_events")

    @cached_property
    def dims(self) -> DataFrame:
        return pieces.piece_dimension(self.table("pieces"))

    @cached_property
    def sequence(self) -> DataFrame:
        return moves.move_sequence(self.raw, self.dims)

    @cached_property
    def round_sequence(self) -> DataFrame:
        """The move sequence with deal and revive events riding in the same shuffle."""
        return moves.move_sequence(self.raw, self.dims, side_events=moves.ROUND_SIDE_EVENTS)

    @cached_property
    def rollup(self) -> DataFrame:
        return rounds.round_rollup(self.round_sequence)

    @cached_property
    def game_events(self) -> DataFrame:
        return games.game_event_rollup(self.raw)

    @cached_property
    def snapshot(self) -> DataFrame:
        return rounds.player_day_snapshot(self.table("player_flags"), self.table("player_arms"))

    @cached_property
    def revives(self) -> DataFrame:
        return rounds.revive_rounds(self.raw)

    @cached_property
    def deals(self) -> DataFrame:
        return rounds.deal_rounds(self.raw)

    @cached_property
    def valid_rounds(self) -> DataFrame:
        return search.valid_rounds(self.rollup)

    @cached_property
    def written_rollup(self) -> DataFrame:
        """What the round table needs of the round rollup, written once, as its board search reads it too."""
        return stage_table(self.rollup.select(*rounds.TABLE_COLUMNS), run_folder(self.spark, "rollup"))

    @cached_property
    def written_game_events(self) -> DataFrame:
        """The game event rollup as a table, a row for each game, for jobs that read it more than once."""
        return stage_table(self.game_events, run_folder(self.spark, "game_events"))

    @cached_property
    def openings(self) -> DataFrame:
        """Opening board and tray of every round, written once: a board search reads them
        for its states and again for its result."""
        rows = self.rollup.select(*moves.R, "round_start", "validity", "board_mask", "opening_tray", "actual", "is_final")
        return stage_table(rows, run_folder(self.spark, "openings"))

    @cached_property
    def states(self) -> search.States:
        return search.search_states(search.valid_rounds(self.openings), self.dims)
