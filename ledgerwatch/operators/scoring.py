"""Z-scores of hourly measures and the outlier flags built on them.

History is per member, ordered by local hour and then the dims ascending
with nulls first, so rows sharing an hour have a fixed order.  Both passes
use the scan of :mod:`.scan`: a busy member's history is split into chunks of
one local day, any other is taken whole.  Hourly rows are shuffled once by
member and chunk, and both passes, and the flag attachment after them, run on
that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DIMS, Config, Guard, Signal
from .scan import is_integral, q, running_moments

HISTORY_ORDER = ("local_hour_ts", *DIMS)


def history_order(extra: Sequence[str] = ()) -> list[str]:
    """Ascending, nulls first: the tie-break shared by every member history."""
    return [f"{q(c)} ASC NULLS FIRST" for c in (*HISTORY_ORDER, *extra)]


def _value(sig: Signal) -> str:
    return f"abs({q(sig.measure)})" if sig.absolute else q(sig.measure)


def running_stats(
    hourly: DataFrame,
    measures: Sequence[str],
    cfg: Config,
    entity: Sequence[str] = ("member_id",),
    chunk: str | None = "local_date",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Running count, mean and sample deviation of measures per entity.

    Adds ``{m}_running_count``, ``{m}_running_mean`` (truncated toward zero for
    integral measures unless ``cfg.mean == "exact"``) and
    ``{m}_running_stddev``.
    """
    order = list(order) if order is not None else history_order()
    values = {m: q(m) for m in measures}
    truncate = [m for m in measures if cfg.mean == "truncated" and is_integral(hourly, m)]
    out = running_moments(hourly, entity, chunk, order, values, truncate, prefix="_rs_", maxima=())
    keep = [q(c) for c in hourly.columns]
    stats = []
    for m in measures:
        stats += [
            f"{q('_rs_' + m + '_n')} AS {q(m + '_running_count')}",
            f"{q('_rs_' + m + '_mean')} AS {q(m + '_running_mean')}",
            f"{q('_rs_' + m + '_sd')} AS {q(m + '_running_stddev')}",
        ]
    return out.selectExpr(*keep, *stats)


def with_zscores(
    hourly: DataFrame,
    signals: Sequence[Signal],
    cfg: Config,
    entity: Sequence[str] = ("member_id",),
    chunk: str | None = "local_date",
    order: Sequence[str] | None = None,
) -> DataFrame:
    """z = (x - running mean) / running sample deviation, for each signal.

    Null when x is null, or the deviation is null or zero.  The running mean
    is truncated toward zero for integral measures unless ``cfg.mean`` is
    ``"exact"``; the deviation always uses the exact mean.
    """
    order = list(order) if order is not None else history_order()
    values = {s.measure: _value(s) for s in signals}
    truncate = [s.measure for s in signals if cfg.mean == "truncated" and is_integral(hourly, s.measure)]
    out = running_moments(hourly, entity, chunk, order, values, truncate, prefix="_zs_", maxima=())
    zs = []
    for s in signals:
        x, mean, sd = values[s.measure], q(f"_zs_{s.measure}_mean"), q(f"_zs_{s.measure}_sd")
        zs.append(f"CASE WHEN {x} IS NOT NULL AND {sd} <> 0 THEN ({x} - {mean}) / {sd} END AS {q(s.z_col)}")
    return out.selectExpr(*[q(c) for c in hourly.columns], *zs)


def guard_sql(guard: Guard, sd: str, running_max: str, tol: float) -> str:
    """The guard as SQL; a null comparison counts as not holding."""
    flat = f"{sd} <= {tol!r}D"
    if guard.kind == "flat":
        return flat
    at = f"abs({running_max} - {float(guard.value)!r}D) <= {tol!r}D"
    joiner = "AND" if guard.kind == "flat_and_max" else "OR"
    return f"(({flat}) {joiner} ({at}))"


def flag_sql(z: str, mean: str, sd: str, running_max: str, k: float, guard: Guard, tol: float) -> str:
    """0 when the guard holds, else 1 when |z - mean| > k * sd + tol, else 0."""
    test = f"abs({z} - {mean}) > {float(k)!r}D * {sd} + {tol!r}D"
    return f"CAST(CASE WHEN {guard_sql(guard, sd, running_max, tol)} THEN 0 WHEN {test} THEN 1 ELSE 0 END AS INT)"


def sweep_col(signal: Signal, i: int) -> str:
    """Column of a signal's flags at the i-th of several thresholds."""
    return f"{signal.flag_col}_{i}"


def with_flags(
    scored: DataFrame,
    signals: Sequence[Signal],
    cfg: Config,
    entity: Sequence[str] = ("member_id",),
    chunk: str | None = "local_date",
    order: Sequence[str] | None = None,
    thresholds: Sequence[float] | None = None,
) -> DataFrame:
    """Flag a row whose z-score is an outlier among the entity's z so far.

    0 when the signal's guard holds; else 1 when |z - mean(z)| > k * sd(z)
    plus the tolerance; else 0.  Mean, deviation and maximum run over the
    non-null z of the rows up to and including this one; never null.

    With ``thresholds``, each signal is flagged at each of them instead of at
    its own k, in columns named by :func:`sweep_col`.
    """
    order = list(order) if order is not None else history_order()
    values = {s.z_col: q(s.z_col) for s in signals}
    need_max = [s.z_col for s in signals if s.guard.kind != "flat"]
    out = running_moments(scored, entity, chunk, order, values, (), prefix="_fl_", maxima=need_max)
    flags = []
    for s in signals:
        p = f"_fl_{s.z_col}"
        running_max = q(f"{p}_max") if s.z_col in need_max else "CAST(NULL AS DOUBLE)"
        named = {s.flag_col: s.k} if thresholds is None else {sweep_col(s, i): k for i, k in enumerate(thresholds)}
        for name, k in named.items():
            expr = flag_sql(q(s.z_col), q(f"{p}_mean"), q(f"{p}_sd"), running_max, k, s.guard, cfg.tolerance)
            flags.append(f"{expr} AS {q(name)}")
    return out.selectExpr(*[q(c) for c in scored.columns], *flags)


def threshold_sweep(flagged: DataFrame, signals: Sequence[Signal], thresholds: Sequence[float]) -> DataFrame:
    """For each signal and threshold, how many rows and members it would flag.

    ``flagged`` has the flags of :func:`with_flags` at all ``thresholds``, so one
    scoring pass serves them, and rows are summed per member before members are
    counted.
    """
    cells = [(s, i, sweep_col(s, i)) for s in signals for i in range(len(thresholds))]
    per_member = flagged.groupBy("member_id").agg(
        *(F.count(s.z_col).alias(s.z_col) for s in signals), *(F.sum(name).alias(name) for _, _, name in cells)
    )
    totals = per_member.agg(
        *(F.coalesce(F.sum(s.z_col), F.lit(0)).alias(s.z_col) for s in signals),
        *(F.struct(F.coalesce(F.sum(name), F.lit(0)).alias("rows"), F.count_if(F.col(name) > 0).alias("members")).alias(name) for _, _, name in cells),
    )
    lines = [
        F.struct(
            F.lit(s.flag_col.removesuffix("_flag")).alias("signal"),
            F.lit(float(thresholds[i])).alias("k"),
            F.col(s.z_col).alias("scored_rows"),
            F.col(name)["rows"].alias("flagged_rows"),
            F.col(name)["members"].alias("flagged_members"),
        )
        for s, i, name in cells
    ]
    share = F.col("flagged_rows") / F.nullif("scored_rows", F.lit(0))
    return totals.select(F.inline(F.array(*lines))).withColumn("flagged_share", share)
