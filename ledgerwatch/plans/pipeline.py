"""The anomaly pipeline as one object of lazily built, shared stages.

Stages are built once per pipeline and shared by every later stage.  The hourly
rows are checkpointed into the cluster's shared checkpoint folder, partitioned
by member and, for busy members, by local day.  Scoring reads them again for the
per-day summaries of busy members; the checkpoint keeps that from re-running the
ledger merge and event shuffle, and a lost executor resumes from there instead
of the raw ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Config
from ..operators import attach, events, filters, hourly, ledger, scoring
from ..session import checkpoint_root


@contextmanager
def static_partitioning(spark: SparkSession) -> Iterator[None]:
    """Plan the enclosed caches and checkpoints without adaptive execution.

    An adaptive plan reports no output partitioning, so a frame cached or
    checkpointed under it forgets the hash partitioning it was built with,
    and every later reader shuffles it again.  Planned statically, the cache
    and the checkpoint keep that partitioning; later queries still run
    adaptively.  The setting is session-wide, so a query that another thread
    plans on the same session meanwhile is planned statically as well.
    """
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back.

    It is planned statically, so the checkpoint keeps ``df``'s partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with static_partitioning(spark):
        return df.checkpoint(eager=True)


class Pipeline:
    """Stages of one report run over a current ledger and identification table."""

    def __init__(
        self,
        current_ledger: DataFrame,
        identifications: DataFrame,
        cfg: Config | None = None,
        checkpoint: bool = True,
        deliveries: DataFrame | None = None,
        busy: int | list[int] = hourly.BUSY,
        apart: tuple[str, ...] = (),
    ):
        """``deliveries``, if given, tell who is busy without merging the ledger for it;
        ``busy`` is the number of them from which on a member's history is split by day,
        or names the members whose history is.  Hourly rows of transactions that differ
        in the ledger's columns ``apart`` are kept apart."""
        self.cfg = cfg or Config()
        self.ledger = current_ledger
        self.ids = identifications
        self.checkpoint = checkpoint
        self.deliveries = current_ledger if deliveries is None else deliveries
        self.busy_from = busy
        self.apart = apart

    @classmethod
    def from_raw(cls, raw_ledger: DataFrame, identifications: DataFrame, cfg: Config | None = None, **kw) -> "Pipeline":
        """Merge raw deliveries to the current ledger first."""
        return cls(ledger.current_state(ledger.scorable(raw_ledger)), identifications, cfg, deliveries=raw_ledger, **kw)

    @classmethod
    def known_at(cls, raw_ledger: DataFrame, identifications: DataFrame, cfg: Config, **kw) -> "Pipeline":
        """See only the deliveries that had arrived by the configuration's ``as_of``."""
        known = ledger.as_known_at(ledger.scorable(raw_ledger), cfg.as_of_ts)
        return cls(known, identifications, cfg, deliveries=raw_ledger, **kw)

    @cached_property
    def busy(self) -> list[int]:
        """The members whose history is split by day."""
        if isinstance(self.busy_from, int):
            return hourly.busy_members(self.deliveries, self.busy_from)
        return self.busy_from

    @cached_property
    def activity(self) -> DataFrame:
        return filters.eligible_activity(self.ledger, self.cfg)

    @cached_property
    def expiries(self) -> DataFrame:
        return filters.eligible_expiries(self.ledger, self.cfg)

    @cached_property
    def activity_events(self) -> DataFrame:
        """Event rows, with the within-minute part of the off-hours count."""
        return events.activity_events(self.activity, self.ids, self.cfg)

    @cached_property
    def expiry_events(self) -> DataFrame:
        return events.expiry_events(self.expiries)

    @cached_property
    def merged(self) -> DataFrame:
        """Events and expiries merged for the hourly rows, from one pass over the ledger."""
        transactions = filters.eligible_events(self.ledger, self.cfg)
        return hourly.merged_events(events.all_events(transactions, self.ids, self.cfg, self.apart), self.cfg, self.apart)

    @cached_property
    def history(self) -> DataFrame:
        """The hourly rows with the part of the member's history they belong to, partitioned by both.

        Where the off-hours count runs on from part to part, the sums per minute
        are kept meanwhile, as that pass reads them twice.
        """
        split = bool(self.busy)
        minutes = hourly.with_parts(hourly.minute_sums(self.merged, self.cfg, self.apart), self.busy)
        if not self.checkpoint:
            return hourly.hours_of_minutes(minutes, self.cfg, hourly.PART, split)
        if self.cfg.offhour_earn == "per_hour" or not split:
            return materialize(hourly.hours_of_minutes(minutes, self.cfg, hourly.PART, split))
        with static_partitioning(minutes.sparkSession):
            kept = minutes.persist()
            try:
                return materialize(hourly.hours_of_minutes(kept, self.cfg, hourly.PART))
            finally:
                kept.unpersist()

    @cached_property
    def hourly(self) -> DataFrame:
        """The 21 hourly columns."""
        return self.history.select(*hourly.HOURLY_COLUMNS)

    def of_histories(self, step: Callable[..., DataFrame]) -> DataFrame:
        """``step`` over the short histories, each whole, and over those split by day.

        Nothing is computed across members, so the two meet only in the result.
        Splitting costs several passes, so it is left out where nobody is busy.
        """
        if not self.busy:
            return step(self.history, entity=("member_id", hourly.PART), chunk=None)
        split = F.col(hourly.PART).isNotNull()
        whole = step(self.history.where(~split), entity=("member_id", hourly.PART), chunk=None)
        return whole.unionByName(step(self.history.where(split), entity=("member_id",), chunk=hourly.PART))

    def _zscores(self, rows: DataFrame, **by) -> DataFrame:
        return scoring.with_zscores(rows, self.cfg.signals, self.cfg, **by)

    def _scored(self, rows: DataFrame, **by) -> DataFrame:
        return scoring.with_flags(self._zscores(rows, **by), self.cfg.signals, self.cfg, **by)

    @cached_property
    def zscores(self) -> DataFrame:
        return self.of_histories(self._zscores)

    @cached_property
    def scored(self) -> DataFrame:
        """Hourly rows with the twelve z-scores and flags."""
        return self.of_histories(self._scored)

    def flagged_at(self, thresholds: Sequence[float]) -> DataFrame:
        """Hourly rows with each signal's flags at every threshold."""
        return self.of_histories(
            lambda rows, **by: scoring.with_flags(self._zscores(rows, **by), self.cfg.signals, self.cfg, thresholds=thresholds, **by)
        )

    def _shown(self, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The scored rows, finished per member, that the lookback shows."""
        return filters.local_lookback(self.of_histories(lambda rows, **by: finish(self._scored(rows, **by))), self.cfg)

    @cached_property
    def counted(self) -> DataFrame:
        """Hourly rows with their number of copies in the report, for sums over it."""
        return self._shown(attach.with_own_copies if self.cfg.flag_attach == "own_row" else attach.with_copies)

    @cached_property
    def report(self) -> DataFrame:
        return self._shown(attach.attach_own_flags if self.cfg.flag_attach == "own_row" else attach.attach_flags)
