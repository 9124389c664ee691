"""Per-job access to the input tables and the shared canonical tables.

A job that needs visits or persons several times would otherwise rebuild
them in every branch of its plan, re-scanning the event log each time. The
context scans the event log once for the stay and patient events, and
checkpoints that spine and the visit and person tables into the session's
checkpoint folder (shared storage on a cluster). Later branches read the
checkpoints, which also cuts the lineage, so a lost executor recomputes only
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as ev
from ..operators import features as ft
from ..session import checkpoint_dir
from ..sources.tables import read_table


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and read it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Cohort:
    """Lazily built, checkpointed cohort tables of one input root, or of the given
    ``events`` instead of its whole event log."""

    def __init__(self, spark: SparkSession, root: str, events: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._events = events
        self._memo: dict = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def events(self) -> DataFrame:
        return self.table("event_log") if self._events is None else self._events

    @property
    def spine(self) -> DataFrame:
        return self._get("spine", lambda: reliable(ev.spine_events(self.events)))

    @property
    def visits(self) -> DataFrame:
        return self._get("visits", lambda: reliable(ev.build_visits(self.spine)))

    @property
    def persons(self) -> DataFrame:
        return self._get("persons", lambda: reliable(ev.build_persons(self.spine)))

    @property
    def conditions(self) -> DataFrame:
        return ev.extract_conditions(self.events)

    def measurements(self, linked_only: bool = False) -> DataFrame:
        return ev.extract_measurements(self.events, linked_only)

    @property
    def lab_aggregates(self) -> DataFrame:
        """Per (visit, item) aggregates of the linked lab readings,
        checkpointed: the lab rows of the event log are read once per job."""
        return self._get("lab_aggregates",
                         lambda: reliable(ft.visit_item_aggregates(self.measurements(linked_only=True))))
