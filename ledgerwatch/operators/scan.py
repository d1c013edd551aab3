"""Running statistics over an entity's ordered history, split into chunks.

A running mean, deviation or maximum "over all rows so far" is naturally a
window partitioned by the entity.  On a ledger where one member can hold a
large share of all rows, that window would put the member's whole history
into one task.  Instead the history is cut into chunks that follow the order
(a day, an hour), and every statistic is assembled from two parts:

* the running value inside the chunk, from a window partitioned by
  (entity, chunk); and
* the total of all earlier chunks, from a per-(entity, chunk) summary table
  whose own running window holds one row per chunk only.

Counts and sums add exactly.  Means and second moments are merged with the
pairwise update of Chan, Golub and LeVeque (1979), which stays exact for a
flat series (every merged deviation is then exactly zero).  Earlier chunks
are combined around a per-entity shift (the entity's first chunk mean), the
usual guard against cancellation in summed squares.

An entity whose history is short enough for one task needs none of that: its
running values come from one window.

Expressions are written as SQL text: one call per column instead of one per
operator keeps plan construction cheap however many values are scanned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return f"`{name}`"


def _names(v: str) -> dict[str, str]:
    keys = ("x", "n", "s", "mu", "m2", "mx", "pn", "ps", "pk", "pa", "pb", "pm", "pq", "pmx", "tot", "mean", "m2t")
    return {k: f"__{v}_{k}" for k in keys}


def _whole_moments(df, entity, order, values, truncate, prefix, maxima) -> DataFrame:
    """:func:`running_moments` of histories that are not split."""
    so_far = (
        f"OVER (PARTITION BY {', '.join(map(q, entity))} ORDER BY {', '.join(order)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    stats = []
    for v, x in values.items():
        n = f"count({x}) {so_far}"
        mean = f"CAST(sum({x}) {so_far} div nullif({n}, 0) AS DOUBLE)" if v in truncate else f"avg({x}) {so_far}"
        stats += [
            f"{n} AS {q(prefix + v + '_n')}",
            f"{mean} AS {q(prefix + v + '_mean')}",
            f"stddev_samp({x}) {so_far} AS {q(prefix + v + '_sd')}",
        ]
        if v in maxima:
            stats.append(f"CAST(max({x}) {so_far} AS DOUBLE) AS {q(prefix + v + '_max')}")
    return df.selectExpr(*map(q, df.columns), *stats)


def running_moments(
    df: DataFrame,
    entity: Sequence[str],
    chunk: str | None,
    order: Sequence[str],
    values: Mapping[str, str],
    truncate: Sequence[str] = (),
    prefix: str = "",
    maxima: Sequence[str] | None = None,
) -> DataFrame:
    """Add running count, mean, sample deviation and maximum per value.

    ``values`` maps a name to a SQL expression over ``df``; ``order`` lists
    SQL sort items (``"local_hour_ts ASC NULLS FIRST"``) that order rows
    within a chunk.  Chunks must follow the history order (every row of an
    earlier chunk comes first) and entity columns must be non-null.  For each
    name ``v`` the result gains ``{prefix}{v}_n`` (non-null values so far),
    ``{prefix}{v}_mean`` (their mean; truncated toward zero for names in
    ``truncate``, which must be integral), ``{prefix}{v}_sd`` (sample
    deviation from the exact mean, null below two values) and, for names in
    ``maxima`` (all by default), ``{prefix}{v}_max``.

    Without a ``chunk``, each entity's history is taken whole, by one task.
    """
    if chunk is None:
        return _whole_moments(df, entity, order, values, truncate, prefix, values if maxima is None else maxima)
    entity = list(entity)
    part = entity + [chunk]
    maxima = list(values) if maxima is None else list(maxima)
    names = {v: _names(prefix + v) for v in values}
    cols = [q(c) for c in df.columns]
    part_sql = ", ".join(q(c) for c in part)
    within = (
        f"OVER (PARTITION BY {part_sql} ORDER BY {', '.join(order)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    base = df.selectExpr(*cols, *[f"{expr} AS {q(names[v]['x'])}" for v, expr in values.items()])

    row_stats, chunk_aggs = [], []
    for v in values:
        n = names[v]
        x = q(n["x"])
        row_stats += [
            f"count({x}) {within} AS {q(n['n'])}",
            f"avg({x}) {within} AS {q(n['mu'])}",
            f"coalesce(var_pop({x}) {within} * count({x}) {within}, 0D) AS {q(n['m2'])}",
        ]
        chunk_aggs += [
            f"count({x}) AS {q(n['n'])}",
            f"avg({x}) AS {q(n['mu'])}",
            f"coalesce(var_pop({x}) * count({x}), 0D) AS {q(n['m2'])}",
        ]
        if v in maxima:
            row_stats.append(f"max({x}) {within} AS {q(n['mx'])}")
            chunk_aggs.append(f"max({x}) AS {q(n['mx'])}")
        if v in truncate:
            row_stats.append(f"sum({x}) {within} AS {q(n['s'])}")
            chunk_aggs.append(f"sum({x}) AS {q(n['s'])}")
    data = base.selectExpr(*cols, *row_stats)

    chunks = base.groupBy(*part).agg(*[F.expr(a) for a in chunk_aggs])
    ent_sql = ", ".join(q(c) for c in entity)
    whole = f"OVER (PARTITION BY {ent_sql} ORDER BY {q(chunk)} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    earlier = f"OVER (PARTITION BY {ent_sql} ORDER BY {q(chunk)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    shifted = chunks.selectExpr(
        "*", *[f"first({q(names[v]['mu'])}, true) {whole} AS {q(names[v]['pk'])}" for v in values]
    )
    prior = []
    for v in values:
        n = names[v]
        cnt, mu, m2, k = q(n["n"]), q(n["mu"]), q(n["m2"]), q(n["pk"])
        prior += [
            f"coalesce(sum({cnt}) {earlier}, 0L) AS {q(n['pn'])}",
            f"coalesce(sum({cnt} * ({mu} - {k})) {earlier}, 0D) AS {q(n['pa'])}",
            f"coalesce(sum({m2} + {cnt} * ({mu} - {k}) * ({mu} - {k})) {earlier}, 0D) AS {q(n['pb'])}",
            f"{k}",
        ]
        if v in maxima:
            prior.append(f"max({q(n['mx'])}) {earlier} AS {q(n['pmx'])}")
        if v in truncate:
            prior.append(f"coalesce(sum({q(n['s'])}) {earlier}, 0L) AS {q(n['ps'])}")
    sums = shifted.selectExpr(*[q(c) for c in part], *prior)
    # Mean and second moment of all earlier chunks, once per chunk rather
    # than once per row.  Divisors are nulled where zero, so no branch ever
    # divides by 0.
    earlier_moments = []
    for v in values:
        n = names[v]
        np_, a, b, k = q(n["pn"]), q(n["pa"]), q(n["pb"]), q(n["pk"])
        earlier_moments += [
            np_,
            f"{k} + {a} / nullif({np_}, 0) AS {q(n['pm'])}",
            f"{b} - {a} * {a} / nullif({np_}, 0) AS {q(n['pq'])}",
        ]
        if v in maxima:
            earlier_moments.append(q(n["pmx"]))
        if v in truncate:
            earlier_moments.append(q(n["ps"]))
    prefix_table = sums.selectExpr(*[q(c) for c in part], *earlier_moments)

    out = data.join(prefix_table, part, "left")
    merged = []
    for v in values:
        n = names[v]
        nw, muw, m2w = q(n["n"]), q(n["mu"]), q(n["m2"])
        np_, mup, m2p = q(n["pn"]), q(n["pm"]), q(n["pq"])
        delta = f"({muw} - {mup})"
        total = f"({np_} + {nw})"
        merged += [
            f"{total} AS {q(n['tot'])}",
            f"CASE WHEN {np_} = 0 THEN {muw} WHEN {nw} = 0 THEN {mup} "
            f"ELSE {mup} + {delta} * {nw} / nullif({total}, 0) END AS {q(n['mean'])}",
            f"CASE WHEN {np_} = 0 THEN {m2w} WHEN {nw} = 0 THEN {m2p} "
            f"ELSE {m2p} + {m2w} + {delta} * {delta} * {np_} * {nw} / nullif({total}, 0) END AS {q(n['m2t'])}",
        ]
        if v in truncate:
            merged.append(f"(({q(n['ps'])} + coalesce({q(n['s'])}, 0)) div nullif({total}, 0)) AS {q(n['s'])}")
        if v in maxima:
            merged.append(f"greatest({q(n['pmx'])}, {q(n['mx'])}) AS {q(n['mx'])}")
    combined = out.selectExpr(*cols, *merged)

    results = []
    for v in values:
        n = names[v]
        tot = q(n["tot"])
        mean = f"CAST({q(n['s'])} AS DOUBLE)" if v in truncate else q(n["mean"])
        results += [
            f"CAST({tot} AS BIGINT) AS {q(prefix + v + '_n')}",
            f"{mean} AS {q(prefix + v + '_mean')}",
            f"sqrt(greatest({q(n['m2t'])}, 0D) / CASE WHEN {tot} >= 2 THEN {tot} - 1 END) AS {q(prefix + v + '_sd')}",
        ]
        if v in maxima:
            results.append(f"CAST({q(n['mx'])} AS DOUBLE) AS {q(prefix + v + '_max')}")
    return combined.selectExpr(*cols, *results)


def is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, INTEGRAL)


def running_total(
    df: DataFrame,
    entity: Sequence[str],
    chunk: str,
    value: str,
    include_current_chunk: bool = False,
    name: str = "running_total",
) -> DataFrame:
    """Sum of ``value`` over the entity's earlier chunks (two-level scan).

    With ``include_current_chunk`` false the result is the total of all rows
    in chunks strictly before this row's chunk; with it true the current
    chunk's rows count as well.  Chunks sort by their own value; a null chunk
    holds an entity's whole history, so nothing comes before it.
    """
    entity = list(entity)
    part = entity + [chunk]
    totals = df.where(F.col(chunk).isNotNull()).groupBy(*part).agg(F.sum(value).alias("_chunk_total"))
    frame_end = Window.currentRow if include_current_chunk else -1
    earlier = Window.partitionBy(*entity).orderBy(chunk).rowsBetween(Window.unboundedPreceding, frame_end)
    totals = totals.select(*part, F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).alias(name))
    return df.join(totals, part, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
