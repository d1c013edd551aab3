"""Codes, thresholds and options of the anomaly pipeline, in one frozen place.

The defaults reproduce the established report exactly, including the places
where its arithmetic looks unintended (truncated integer means, off-hours
earns summed from running totals, expiries paired by instant, flags joined
on a key that ignores location).  Each of those four behaviours has an
opt-in correction in :class:`Config`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta, timezone

# Ledger transaction type codes the report reads.
EARN = 24
REDEEM = 26
EXPIRE = 28
ACTIVITY_TYPES = (EARN, REDEEM)

# Only posted transactions count.
POSTED = 1
# Taken back after it was posted.
REVERSED = 2

# Identification channels: how the member was recognised at the till.
PHONE = 4
BARCODE = 1

# Initiator code of the platform itself (batch jobs, automatic expiry);
# it is exempt from the rapid-transaction rule.
SYSTEM_INITIATOR = 100

# Off hours are judged on the stored clock: hours 23, 0, 1, 2 and 3.
OFF_HOURS = (23, 0, 1, 2, 3)

# The local business clock runs this many hours ahead of the stored clock.
LOCAL_OFFSET_HOURS = 3

# Days of history the report looks back over, the as_of date included.
LOOKBACK_DAYS = 90

# Tolerance applied to every float comparison of the flag rules.
TOLERANCE = 1e-9

# The fourteen hourly measures, in report column order.
HOURLY_MEASURES = (
    "earn_points",
    "earn_count",
    "phone_count",
    "barcode_count",
    "redeem_points",
    "redeem_count",
    "expired_points",
    "expired_count",
    "phone_points",
    "barcode_points",
    "offhour_earn_count",
    "offhour_redeem_count",
    "context_earn_count",
    "context_redeem_count",
)

# Dimensions of an hourly row besides the member and the hour.
DIMS = ("location_id", "initiated_by", "terminal_id")


@dataclass(frozen=True)
class Guard:
    """When a signal is muted regardless of its deviation.

    ``kind`` is ``"flat"`` (the running deviation of z is zero),
    ``"flat_and_max"`` (flat and the running maximum of z equals ``value``) or
    ``"flat_or_max"`` (flat, or the running maximum of z equals ``value``).
    """

    kind: str = "flat"
    value: float | None = None

    def __post_init__(self) -> None:
        if self.kind not in ("flat", "flat_and_max", "flat_or_max"):
            raise ValueError(f"unknown guard kind {self.kind!r}")
        if self.kind != "flat" and self.value is None:
            raise ValueError(f"guard {self.kind!r} needs a value")

    @classmethod
    def parse(cls, text: str) -> "Guard":
        """Read ``'flat'``, ``'flat and max = v'`` or ``'flat or max = v'``."""
        words = " ".join(text.lower().replace("=", " = ").split())
        if words == "flat":
            return cls("flat")
        for joiner, kind in ((" and ", "flat_and_max"), (" or ", "flat_or_max")):
            prefix = "flat" + joiner + "max = "
            if words.startswith(prefix):
                return cls(kind, float(words[len(prefix):]))
        raise ValueError(f"cannot read guard {text!r}")


@dataclass(frozen=True)
class Signal:
    """One behavioural signal: a measure scored as z, then flagged with k."""

    measure: str
    k: float
    guard: Guard = field(default_factory=Guard)
    absolute: bool = False

    @property
    def z_col(self) -> str:
        return f"{self.measure}_z"

    @property
    def flag_col(self) -> str:
        return f"{self.measure}_flag"

    @property
    def min_history(self) -> int:
        """Fewest z-scores with which the flag can possibly be 1.

        Among n values none lies more than (n - 1) / sqrt(n) sample deviations
        from their mean, so the flag needs the smallest n with that bound
        above k.
        """
        n = 2
        while (n - 1) / n**0.5 <= self.k:
            n += 1
        return n


# The twelve built-in signals, in report order.
SIGNALS = (
    Signal("earn_points", 2.0, Guard("flat")),
    Signal("redeem_points", 2.0, Guard("flat"), absolute=True),
    Signal("earn_count", 3.0, Guard("flat_and_max", 1.0)),
    Signal("redeem_count", 3.0, Guard("flat_and_max", 0.0)),
    Signal("phone_count", 3.0, Guard("flat_or_max", 1.0)),
    Signal("barcode_count", 3.0, Guard("flat_or_max", 1.0)),
    Signal("phone_points", 3.0, Guard("flat")),
    Signal("barcode_points", 3.0, Guard("flat")),
    Signal("offhour_earn_count", 3.0, Guard("flat")),
    Signal("offhour_redeem_count", 3.0, Guard("flat_and_max", 1.0)),
    Signal("context_earn_count", 1.75, Guard("flat")),
    Signal("context_redeem_count", 1.5, Guard("flat_and_max", 1.0)),
)

SIGNALS_BY_NAME = {s.measure: s for s in SIGNALS}
FLAG_COLUMNS = tuple(s.flag_col for s in SIGNALS)
Z_COLUMNS = tuple(s.z_col for s in SIGNALS)


def signal_for(name: str) -> Signal:
    """Look a built-in signal up by measure or flag column name."""
    key = name[: -len("_flag")] if name.endswith("_flag") else name
    if key not in SIGNALS_BY_NAME:
        raise KeyError(f"unknown signal {name!r}")
    return SIGNALS_BY_NAME[key]


def to_datetime(value: datetime | date | str | None) -> datetime:
    """Normalise an as_of argument; None means now on the stored clock."""
    if value is None:
        return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    text = str(value).strip().replace("T", " ")
    return datetime.fromisoformat(text)


@dataclass(frozen=True)
class Config:
    """Everything that parameterises one run of the report.

    mean: ``"truncated"`` reproduces integer averaging of integral measures,
        ``"exact"`` uses fractional running means everywhere.
    offhour_earn: ``"running"`` sums each event's running off-hours count per
        hour; ``"per_hour"`` counts off-hours earn transactions in the hour.
    expiry_merge: ``"instant"`` pairs expiries with events of the same member
        and instant (m x n rows); ``"union"`` keeps expiries as their own rows.
    flag_attach: ``"shared_key"`` attaches the flags of every located row that
        shares hour, member, initiator and terminal; ``"own_row"`` attaches a
        row's own flags.
    """

    as_of: datetime | date | str | None = None
    lookback_days: int | None = LOOKBACK_DAYS
    offset_hours: int = LOCAL_OFFSET_HOURS
    off_hours: tuple[int, ...] = OFF_HOURS
    mean: str = "truncated"
    offhour_earn: str = "running"
    expiry_merge: str = "instant"
    flag_attach: str = "shared_key"
    signals: tuple[Signal, ...] = SIGNALS
    tolerance: float = TOLERANCE

    def __post_init__(self) -> None:
        checks = {
            "mean": ("truncated", "exact"),
            "offhour_earn": ("running", "per_hour"),
            "expiry_merge": ("instant", "union"),
            "flag_attach": ("shared_key", "own_row"),
        }
        for name, allowed in checks.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {allowed}")
        if self.lookback_days is not None and self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1, or None for no cutoff")

    @property
    def as_of_ts(self) -> datetime:
        return to_datetime(self.as_of)

    @property
    def first_date(self) -> date | None:
        """First stored (and local) date kept by the lookback; None keeps all."""
        if self.lookback_days is None:
            return None
        return self.as_of_ts.date() - timedelta(days=self.lookback_days - 1)

    @classmethod
    def uncut(cls, **changes) -> "Config":
        """Every date kept: the view a continuously maintained table holds."""
        return cls(lookback_days=None, **changes)

    def with_options(self, **changes) -> "Config":
        return replace(self, **changes)

    @classmethod
    def corrected(cls, **changes) -> "Config":
        """All four corrections on: exact means, per-hour off-hours earns,
        expiries at their own place and flags on their own row."""
        base = dict(mean="exact", offhour_earn="per_hour", expiry_merge="union", flag_attach="own_row")
        base.update(changes)
        return cls(**base)
