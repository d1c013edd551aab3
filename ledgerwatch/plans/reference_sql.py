"""Independent SQL statements of what the core jobs return, for DuckDB.

Each constant is a complete statement over the export's tables registered as
views under their own names (``point_transactions``,
``transaction_id_types``, ``transaction_types``, ``locations``,
``terminals``).  They are written directly from the definitions, with plain
windows over each member's whole history, so they share no code with the
Spark jobs; the test suite runs both and compares the rows.  They use the
default reporting cutoff.  Doubles are rounded to 6 places in the last
projection (plus 0.0, so a negative zero compares equal), and the flag rules
use the same 1e-9 tolerance as the jobs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from ..config import SIGNALS
from .defaults import REPORT_AS_OF

FIRST_DATE = (REPORT_AS_OF.date() - timedelta(days=89)).isoformat()

_OFF = "hour(ts) IN (23, 0, 1, 2, 3)"

# Current ledger, eligible rows, identification join, events, expiries,
# merged events and hourly rows: the chain every report query starts from.
_CHAIN = f"""
ledger AS (
    SELECT id, member_id, ts, transaction_type_id, status, points, location_id, initiated_by,
           terminal_id, reference_no, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn
          FROM point_transactions) WHERE rn = 1
),
activity AS (
    SELECT * FROM ledger
    WHERE status = 1 AND transaction_type_id IN (24, 26) AND CAST(ts AS DATE) >= DATE '{FIRST_DATE}'
),
expiry_tx AS (
    SELECT * FROM ledger
    WHERE status = 1 AND transaction_type_id = 28 AND CAST(ts AS DATE) >= DATE '{FIRST_DATE}'
),
identified AS (
    SELECT a.*, t.id_type_id FROM activity a
    LEFT JOIN transaction_id_types t ON a.member_id = t.member_id AND a.id = t.transaction_id
),
event_groups AS (
    SELECT ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id,
        CAST(count(CASE WHEN transaction_type_id = 24 THEN id END) AS BIGINT) AS earn_count,
        CAST(count(CASE WHEN transaction_type_id = 24 AND id_type_id = 4 THEN points END) AS BIGINT) AS phone_count,
        CAST(count(CASE WHEN transaction_type_id = 24 AND id_type_id = 1 THEN points END) AS BIGINT) AS barcode_count,
        CAST(sum(CASE WHEN transaction_type_id = 24 THEN points END) AS BIGINT) AS earn_points,
        CAST(sum(CASE WHEN transaction_type_id = 24 AND id_type_id = 4 THEN points END) AS BIGINT) AS phone_points,
        CAST(sum(CASE WHEN transaction_type_id = 24 AND id_type_id = 1 THEN points END) AS BIGINT) AS barcode_points,
        CAST(count(CASE WHEN transaction_type_id = 26 THEN id END) AS BIGINT) AS redeem_count,
        CAST(sum(CASE WHEN transaction_type_id = 26 THEN points END) AS BIGINT) AS redeem_points,
        CAST(count(CASE WHEN {_OFF} AND transaction_type_id = 26 THEN 1 END) AS BIGINT) AS offhour_redeem_count,
        CAST(count(CASE WHEN transaction_type_id = 24 THEN 1 END) AS BIGINT) AS context_earn_count,
        CAST(count(CASE WHEN transaction_type_id = 26 THEN 1 END) AS BIGINT) AS context_redeem_count
    FROM identified
    GROUP BY ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id
),
events AS (
    SELECT *, CAST(sum(CASE WHEN transaction_type_id = 24 AND {_OFF} THEN 1 ELSE 0 END)
              OVER (PARTITION BY member_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS BIGINT) AS offhour_earn_running
    FROM event_groups
),
expiries AS (
    SELECT ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id,
        CAST(sum(points) AS BIGINT) AS expired_points, CAST(count(id) AS BIGINT) AS expired_count
    FROM expiry_tx
    GROUP BY ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id
),
merged AS (
    SELECT
        coalesce(e.ts, x.ts) AS ts, coalesce(e.member_id, x.member_id) AS member_id,
        coalesce(e.location_id, x.location_id) AS location_id,
        coalesce(e.initiated_by, x.initiated_by) AS initiated_by,
        coalesce(e.terminal_id, x.terminal_id) AS terminal_id,
        e.earn_points, e.earn_count, e.phone_count, e.barcode_count, e.redeem_points, e.redeem_count,
        e.phone_points, e.barcode_points, e.offhour_earn_running, e.offhour_redeem_count,
        e.context_earn_count, e.context_redeem_count, x.expired_points, x.expired_count
    FROM events e FULL JOIN expiries x ON e.member_id = x.member_id AND e.ts = x.ts
),
hourly AS (
    SELECT * FROM (
        SELECT date_trunc('hour', ts) AS hour_ts,
            date_trunc('hour', ts) + INTERVAL 3 HOUR AS local_hour_ts,
            CAST(date_trunc('hour', ts) + INTERVAL 3 HOUR AS DATE) AS local_date,
            member_id, location_id, initiated_by, terminal_id,
            CAST(sum(earn_points) AS BIGINT) AS earn_points,
            CAST(sum(earn_count) AS BIGINT) AS earn_count,
            CAST(sum(phone_count) AS BIGINT) AS phone_count,
            CAST(sum(barcode_count) AS BIGINT) AS barcode_count,
            CAST(sum(redeem_points) AS BIGINT) AS redeem_points,
            CAST(sum(redeem_count) AS BIGINT) AS redeem_count,
            CAST(sum(expired_points) AS BIGINT) AS expired_points,
            CAST(sum(expired_count) AS BIGINT) AS expired_count,
            CAST(sum(phone_points) AS BIGINT) AS phone_points,
            CAST(sum(barcode_points) AS BIGINT) AS barcode_points,
            CAST(sum(offhour_earn_running) AS BIGINT) AS offhour_earn_count,
            CAST(sum(offhour_redeem_count) AS BIGINT) AS offhour_redeem_count,
            CAST(sum(context_earn_count) AS BIGINT) AS context_earn_count,
            CAST(sum(context_redeem_count) AS BIGINT) AS context_redeem_count
        FROM merged
        GROUP BY 1, 2, 3, 4, 5, 6, 7
    ) WHERE local_date >= DATE '{FIRST_DATE}'
)"""

_HISTORY = (
    "PARTITION BY member_id ORDER BY local_hour_ts, location_id ASC NULLS FIRST, "
    "initiated_by ASC NULLS FIRST, terminal_id ASC NULLS FIRST "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)


def _z(measure: str, absolute: bool) -> str:
    x = f"abs({measure})" if absolute else measure
    return (
        f"({x} - (sum({x}) OVER w // count({x}) OVER w)) / nullif(stddev_samp({x}) OVER w, 0) AS {measure}_z"
    )


def _flag(measure: str, k: float, kind: str, value: float | None) -> str:
    z = f"{measure}_z"
    flat = f"stddev_samp({z}) OVER w <= 1e-9"
    if kind == "flat":
        guard = flat
    else:
        at = f"abs(max({z}) OVER w - {value}) <= 1e-9"
        guard = f"({flat}) {'AND' if kind == 'flat_and_max' else 'OR'} ({at})"
    test = f"abs({z} - avg({z}) OVER w) > {k} * stddev_samp({z}) OVER w + 1e-9"
    return f"CASE WHEN {guard} THEN 0 WHEN {test} THEN 1 ELSE 0 END AS {measure}_flag"


_ZSCORES = (
    "zscored AS (SELECT *, "
    + ", ".join(_z(s.measure, s.absolute) for s in SIGNALS)
    + f" FROM hourly WINDOW w AS ({_HISTORY}))"
)
_FLAGS = (
    "flagged AS (SELECT *, "
    + ", ".join(_flag(s.measure, s.k, s.guard.kind, s.guard.value) for s in SIGNALS)
    + f" FROM zscored WINDOW w AS ({_HISTORY}))"
)
_FLAG_LIST = ", ".join(f"f.{s.measure}_flag" for s in SIGNALS)
_REPORT = f"""report AS (
    SELECT h.*, {_FLAG_LIST}
    FROM hourly h LEFT JOIN flagged f
      ON f.local_hour_ts = h.local_hour_ts AND f.member_id = h.member_id AND f.location_id IS NOT NULL
     AND f.initiated_by = h.initiated_by AND f.terminal_id = h.terminal_id
)"""


def _round(col: str) -> str:
    return f"round({col}, 6) + 0.0 AS {col}"


KEY6 = "local_hour_ts, local_date, member_id, location_id, initiated_by, terminal_id"

HOURLY_ACTIVITY_SQL = f"WITH {_CHAIN} SELECT * FROM hourly"

ACTIVITY_EVENTS_SQL = f"""WITH {_CHAIN}
SELECT ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id, earn_count, phone_count,
       barcode_count, earn_points, phone_points, barcode_points, redeem_count, redeem_points,
       offhour_earn_running, offhour_redeem_count, context_earn_count, context_redeem_count
FROM events"""

EXPIRY_EVENTS_SQL = f"WITH {_CHAIN} SELECT * FROM expiries"

MERGE_EXPIRIES_SQL = f"WITH {_CHAIN} SELECT * FROM merged"

ZSCORES_SQL = f"""WITH {_CHAIN}, {_ZSCORES}
SELECT {KEY6}, {", ".join(_round(s.z_col) for s in SIGNALS)} FROM zscored"""

FLAGS_SQL = f"""WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}
SELECT {KEY6}, {", ".join(s.flag_col for s in SIGNALS)} FROM flagged"""

ANOMALY_REPORT_SQL = f"WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}, {_REPORT} SELECT * FROM report"


def flag_signal_sql(measure: str) -> str:
    """One built-in signal's z-score and flag per hourly row."""
    return f"""WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}
SELECT {KEY6}, {_round(measure + "_z")}, {measure}_flag FROM flagged"""


MEMBER_SUMMARY_SQL = f"""WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}, {_REPORT}
SELECT member_id,
    CAST(sum(earn_points) AS BIGINT) AS total_earn_points, CAST(sum(earn_count) AS BIGINT) AS total_earn_count,
    CAST(sum(phone_count) AS BIGINT) AS total_phone_count, CAST(sum(barcode_count) AS BIGINT) AS total_barcode_count,
    CAST(sum(redeem_points) AS BIGINT) AS total_redeem_points, CAST(sum(redeem_count) AS BIGINT) AS total_redeem_count,
    CAST(sum(expired_points) AS BIGINT) AS total_expired_points,
    CAST(sum(expired_count) AS BIGINT) AS total_expired_count,
    CAST(sum(phone_points) AS BIGINT) AS total_phone_points, CAST(sum(barcode_points) AS BIGINT) AS total_barcode_points,
    max(offhour_earn_count) AS max_offhour_earn_count, max(offhour_redeem_count) AS max_offhour_redeem_count,
    {", ".join(f"CAST(count(CASE WHEN {s.flag_col} = 1 THEN 1 END) AS BIGINT) AS count_{s.flag_col}" for s in SIGNALS)}
FROM report GROUP BY member_id ORDER BY member_id NULLS FIRST"""

_SUMMARY_TAIL = "FROM report GROUP BY member_id ORDER BY member_id NULLS FIRST"
FLAGGED_MEMBER_SUMMARY_SQL = MEMBER_SUMMARY_SQL.replace(
    _SUMMARY_TAIL,
    "FROM report WHERE member_id IN (SELECT member_id FROM report WHERE earn_points_flag = 1) "
    "GROUP BY member_id ORDER BY member_id NULLS FIRST",
)
assert FLAGGED_MEMBER_SUMMARY_SQL != MEMBER_SUMMARY_SQL

DAILY_FLAG_COUNTS_SQL = f"""WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}, {_REPORT}
SELECT local_date, CAST(count(*) AS BIGINT) AS report_rows,
    {", ".join(f"CAST(count(CASE WHEN {s.flag_col} = 1 THEN 1 END) AS BIGINT) AS count_{s.flag_col}" for s in SIGNALS)}
FROM report GROUP BY local_date"""

RAPID_TRANSACTIONS_SQL = f"""WITH {_CHAIN}
SELECT ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id,
    CASE WHEN count(*) OVER (PARTITION BY member_id, date_trunc('hour', ts)) > 2
          AND transaction_type_id = 24 AND initiated_by IS NOT NULL AND initiated_by <> 100
         THEN 1 ELSE 0 END AS rapid_flag
FROM events"""

PREVIOUS_HOUR_SQL = f"""WITH {_CHAIN}
SELECT ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id,
    date_trunc('hour', lag(ts) OVER (PARTITION BY member_id ORDER BY ts, location_id ASC NULLS FIRST,
        initiated_by ASC NULLS FIRST, terminal_id ASC NULLS FIRST, transaction_type_id ASC NULLS FIRST))
        AS previous_hour_ts
FROM events"""

LEDGER_CURRENT_STATE_SQL = f"WITH {_CHAIN} SELECT * FROM ledger"

ELIGIBLE_TRANSACTIONS_SQL = f"""WITH {_CHAIN}
SELECT *, 'activity' AS branch FROM activity UNION ALL SELECT *, 'expiry' AS branch FROM expiry_tx"""

WITH_ID_TYPE_SQL = f"WITH {_CHAIN} SELECT * FROM identified"

LATE_ARRIVALS_SQL = """
SELECT CAST(ts + INTERVAL 3 HOUR AS DATE) AS local_date, transaction_type_id,
    CAST(count(*) AS BIGINT) AS deliveries,
    CAST(count_if(ingested_at - ts > INTERVAL 24 HOUR) AS BIGINT) AS late_deliveries,
    CAST(max(CAST(trunc(epoch(ingested_at - ts) / 3600) AS BIGINT)) AS BIGINT) AS max_delay_hours
FROM point_transactions GROUP BY 1, 2"""

LOCATION_ACTIVITY_DAILY_SQL = f"""WITH {_CHAIN}, both_branches AS (
    SELECT * FROM activity UNION ALL SELECT * FROM expiry_tx)
SELECT CAST(ts + INTERVAL 3 HOUR AS DATE) AS local_date, location_id,
    CAST(sum(CASE WHEN transaction_type_id = 24 THEN points END) AS BIGINT) AS earn_points,
    CAST(sum(CASE WHEN transaction_type_id = 26 THEN points END) AS BIGINT) AS redeem_points,
    CAST(sum(CASE WHEN transaction_type_id = 28 THEN points END) AS BIGINT) AS expired_points,
    CAST(count_if(transaction_type_id = 24) AS BIGINT) AS earn_count,
    CAST(count_if(transaction_type_id = 26) AS BIGINT) AS redeem_count,
    CAST(count_if(transaction_type_id = 28) AS BIGINT) AS expired_count,
    CAST(count(DISTINCT member_id) AS BIGINT) AS members
FROM both_branches GROUP BY 1, 2"""


_FLAG_COUNTS = ", ".join(
    f"CAST(count(CASE WHEN {s.flag_col} = 1 THEN 1 END) AS BIGINT) AS count_{s.flag_col}" for s in SIGNALS
)
_ANY_FLAG = " OR ".join(f"{s.flag_col} = 1" for s in SIGNALS)
_FLAGS_SET = " + ".join(f"CASE WHEN {s.flag_col} = 1 THEN 1 ELSE 0 END" for s in SIGNALS)
_REPORT_CHAIN = f"WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}, {_REPORT}"
_LEDGER_COLS = (
    "id, member_id, ts, transaction_type_id, status, points, location_id, initiated_by, terminal_id, "
    "reference_no, ingested_at"
)
_EVENT_KEY = "ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id"

LEDGER_ROWS_SQL = f"SELECT {_LEDGER_COLS} FROM point_transactions"

IDENTIFICATION_ROWS_SQL = "SELECT transaction_id, member_id, id_type_id FROM transaction_id_types"

LOOKBACK_WINDOW_SQL = f"WITH {_CHAIN} SELECT * FROM ledger WHERE CAST(ts AS DATE) >= DATE '{FIRST_DATE}'"

LOCAL_TIME_SQL = f"""WITH {_CHAIN}
SELECT *, date_trunc('hour', ts) AS hour_ts, date_trunc('hour', ts) + INTERVAL 3 HOUR AS local_hour_ts,
    CAST(date_trunc('hour', ts) + INTERVAL 3 HOUR AS DATE) AS local_date
FROM ledger"""

OFF_HOURS_TRANSACTIONS_SQL = f"WITH {_CHAIN} SELECT * FROM activity WHERE {_OFF}"

OFFHOUR_RUNNING_SQL = f"WITH {_CHAIN} SELECT {_EVENT_KEY}, offhour_earn_running FROM events"

MERGE_EXPIRIES_UNION_SQL = f"""WITH {_CHAIN}
SELECT ts, member_id, location_id, initiated_by, terminal_id, earn_points, earn_count, phone_count, barcode_count,
    redeem_points, redeem_count, phone_points, barcode_points, offhour_earn_running, offhour_redeem_count,
    context_earn_count, context_redeem_count, CAST(NULL AS BIGINT) AS expired_points,
    CAST(NULL AS BIGINT) AS expired_count
FROM events
UNION ALL
SELECT ts, member_id, location_id, initiated_by, terminal_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, NULL, NULL, expired_points, expired_count
FROM expiries"""

OFFHOUR_PER_HOUR_SQL = f"""WITH {_CHAIN}
SELECT * FROM (
    SELECT date_trunc('hour', ts) AS hour_ts, member_id, location_id, initiated_by, terminal_id,
        CAST(count(CASE WHEN transaction_type_id = 24 AND {_OFF} THEN 1 END) AS BIGINT) AS offhour_earn_count
    FROM activity GROUP BY 1, 2, 3, 4, 5)
WHERE CAST(hour_ts + INTERVAL 3 HOUR AS DATE) >= DATE '{FIRST_DATE}'"""

RUNNING_STATS_SQL = f"""WITH {_CHAIN}
SELECT hour_ts, member_id, location_id, initiated_by, terminal_id,
    round(CAST(sum(earn_points) OVER w // count(earn_points) OVER w AS DOUBLE), 6) + 0.0 AS running_mean,
    round(stddev_samp(earn_points) OVER w, 6) + 0.0 AS running_stddev,
    CAST(count(earn_points) OVER w AS BIGINT) AS running_count
FROM hourly WINDOW w AS ({_HISTORY})"""


def _z_exact(measure: str, absolute: bool) -> str:
    x = f"abs({measure})" if absolute else measure
    return f"({x} - avg({x}) OVER w) / nullif(stddev_samp({x}) OVER w, 0) AS {measure}_z"


ZSCORES_EXACT_MEAN_SQL = f"""WITH {_CHAIN}, zscored AS (
    SELECT *, {", ".join(_z_exact(s.measure, s.absolute) for s in SIGNALS)} FROM hourly WINDOW w AS ({_HISTORY}))
SELECT {KEY6}, {", ".join(_round(s.z_col) for s in SIGNALS)} FROM zscored"""

ATTACH_FLAGS_OWN_ROW_SQL = f"""WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}
SELECT hour_ts, local_hour_ts, local_date, member_id, location_id, initiated_by, terminal_id, earn_points,
    earn_count, phone_count, barcode_count, redeem_points, redeem_count, expired_points, expired_count,
    phone_points, barcode_points, offhour_earn_count, offhour_redeem_count, context_earn_count,
    context_redeem_count, {", ".join(s.flag_col for s in SIGNALS)}
FROM flagged"""


def _corrected_chain() -> str:
    """The chain with expiries as rows of their own place and off-hours earns
    counted per hour (each off-hours earn transaction once)."""
    start, end = _CHAIN.index("merged AS ("), _CHAIN.index("hourly AS (")
    events_end = _CHAIN.index("\n    FROM identified\n    GROUP BY ")
    union = """merged AS (
    SELECT ts, member_id, location_id, initiated_by, terminal_id, earn_points, earn_count, phone_count,
        barcode_count, redeem_points, redeem_count, phone_points, barcode_points, offhour_earn_tx,
        offhour_redeem_count, context_earn_count, context_redeem_count,
        CAST(NULL AS BIGINT) AS expired_points, CAST(NULL AS BIGINT) AS expired_count
    FROM events
    UNION ALL
    SELECT ts, member_id, location_id, initiated_by, terminal_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
        NULL, NULL, NULL, NULL, expired_points, expired_count
    FROM expiries
),
"""
    per_tx = (
        f",\n        CAST(count(DISTINCT CASE WHEN transaction_type_id = 24 AND {_OFF} THEN id END) AS BIGINT)"
        " AS offhour_earn_tx"
    )
    chain = _CHAIN[:events_end] + per_tx + _CHAIN[events_end:start] + union + _CHAIN[end:]
    running = "CAST(sum(offhour_earn_running) AS BIGINT) AS offhour_earn_count"
    assert running in chain
    return chain.replace(running, "CAST(sum(offhour_earn_tx) AS BIGINT) AS offhour_earn_count")


_EXACT_ZSCORES = (
    "zscored AS (SELECT *, "
    + ", ".join(_z_exact(s.measure, s.absolute) for s in SIGNALS)
    + f" FROM hourly WINDOW w AS ({_HISTORY}))"
)

ANOMALY_REPORT_CORRECTED_SQL = f"""WITH {_corrected_chain()}, {_EXACT_ZSCORES}, {_FLAGS}
SELECT hour_ts, local_hour_ts, local_date, member_id, location_id, initiated_by, terminal_id, earn_points,
    earn_count, phone_count, barcode_count, redeem_points, redeem_count, expired_points, expired_count,
    phone_points, barcode_points, offhour_earn_count, offhour_redeem_count, context_earn_count,
    context_redeem_count, {", ".join(s.flag_col for s in SIGNALS)}
FROM flagged"""

SIGNAL_FLAGS_SQL = f"""WITH {_CHAIN}, {_ZSCORES}, {_FLAGS}
SELECT {KEY6}, round(earn_points_z, 6) + 0.0 AS z, earn_points_flag AS flag FROM flagged"""

MEMBER_TOTALS_SQL = f"""{_REPORT_CHAIN}
SELECT member_id,
    CAST(sum(earn_points) AS BIGINT) AS total_earn_points, CAST(sum(earn_count) AS BIGINT) AS total_earn_count,
    CAST(sum(phone_count) AS BIGINT) AS total_phone_count, CAST(sum(barcode_count) AS BIGINT) AS total_barcode_count,
    CAST(sum(redeem_points) AS BIGINT) AS total_redeem_points, CAST(sum(redeem_count) AS BIGINT) AS total_redeem_count,
    CAST(sum(expired_points) AS BIGINT) AS total_expired_points,
    CAST(sum(expired_count) AS BIGINT) AS total_expired_count,
    CAST(sum(phone_points) AS BIGINT) AS total_phone_points, CAST(sum(barcode_points) AS BIGINT) AS total_barcode_points,
    max(offhour_earn_count) AS max_offhour_earn_count, max(offhour_redeem_count) AS max_offhour_redeem_count,
    CAST(sum(context_earn_count) AS BIGINT) AS total_context_earn_count,
    CAST(sum(context_redeem_count) AS BIGINT) AS total_context_redeem_count
FROM report GROUP BY member_id"""

MEMBER_FLAG_COUNTS_SQL = f"{_REPORT_CHAIN} SELECT member_id, {_FLAG_COUNTS} FROM report GROUP BY member_id"

FLAGGED_REPORT_SQL = f"{_REPORT_CHAIN} SELECT * FROM report WHERE earn_points_flag = 1"

FLAGGED_MEMBERS_SQL = f"{_REPORT_CHAIN} SELECT DISTINCT member_id FROM report WHERE earn_points_flag = 1"

MEMBER_INVESTIGATION_SQL = f"""{_REPORT_CHAIN}
SELECT * FROM report WHERE member_id IN (SELECT member_id FROM report WHERE earn_points_flag = 1)"""

HOURLY_TIMELINE_SQL = MEMBER_INVESTIGATION_SQL

DAILY_ALERTS_SQL = f"""{_REPORT_CHAIN}
SELECT *, CAST({_FLAGS_SET} AS INTEGER) AS flags_set FROM report
WHERE local_date = DATE '{(REPORT_AS_OF + timedelta(hours=3)).date() - timedelta(days=1)}' AND ({_ANY_FLAG})"""

_ALERT_DAY = (REPORT_AS_OF + timedelta(hours=3)).date() - timedelta(days=1)
_FIRED = " + ".join(f"max(CASE WHEN {s.flag_col} = 1 THEN 1 ELSE 0 END)" for s in SIGNALS)

MEMBER_RISK_RANKING_SQL = f"""{_REPORT_CHAIN}, per_member AS (
    SELECT member_id, CAST({_FIRED} AS BIGINT) AS signals_fired,
        CAST(count(CASE WHEN {_ANY_FLAG} THEN 1 END) AS BIGINT) AS flagged_rows,
        max(CASE WHEN {_ANY_FLAG} THEN local_hour_ts END) AS last_flagged_hour
    FROM report
    WHERE local_date BETWEEN DATE '{_ALERT_DAY - timedelta(days=6)}' AND DATE '{_ALERT_DAY}'
    GROUP BY member_id
)
SELECT *, CAST(rank() OVER (ORDER BY signals_fired DESC) AS BIGINT) AS risk_rank
FROM per_member WHERE signals_fired > 0"""

LOCATION_FLAG_RATES_SQL = f"""{_REPORT_CHAIN}
SELECT location_id, CAST(count(*) AS BIGINT) AS report_rows, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
    CAST(count(CASE WHEN {_ANY_FLAG} THEN 1 END) AS BIGINT) AS flagged_rows,
    round(count(CASE WHEN {_ANY_FLAG} THEN 1 END) / count(*), 6) + 0.0 AS flagged_share
FROM report GROUP BY location_id"""

SIGNAL_FIRE_RATES_SQL = f"""{_REPORT_CHAIN}
""" + "\nUNION ALL\n".join(
    f"SELECT '{s.flag_col}' AS signal, CAST(count({s.flag_col}) AS BIGINT) AS rows_scored, "
    f"CAST(count(CASE WHEN {s.flag_col} = 1 THEN 1 END) AS BIGINT) AS rows_flagged, "
    f"round(count(CASE WHEN {s.flag_col} = 1 THEN 1 END) / nullif(count({s.flag_col}), 0), 6) + 0.0 AS fire_rate "
    f"FROM report"
    for s in SIGNALS
)

SCORE_DIAGNOSTICS_SQL = f"""WITH {_CHAIN}, {_ZSCORES}
SELECT {KEY6}, round(abs(earn_points_z), 6) + 0.0 AS abs_z,
    round(abs(avg(earn_points_z) OVER w), 6) + 0.0 AS abs_mean_z,
    round(1.5 * stddev_samp(earn_points_z) OVER w, 6) + 0.0 AS threshold
FROM zscored WINDOW w AS ({_HISTORY})"""

SIGNAL_WARMUP_STATUS_SQL = f"""WITH {_CHAIN}, {_ZSCORES}
SELECT member_id, {", ".join(f"CAST(count({s.z_col}) AS BIGINT) AS scored_{s.measure}" for s in SIGNALS)},
    CAST({" + ".join(f"CASE WHEN count({s.z_col}) >= {s.min_history} THEN 1 ELSE 0 END" for s in SIGNALS)}
        AS BIGINT) AS ready_signals
FROM zscored GROUP BY member_id"""

MEMBER_ACTIVITY_BASELINE_SQL = f"""WITH {_CHAIN}
SELECT member_id, CAST(count(earn_points) AS BIGINT) AS hours,
    CAST(sum(earn_points) // nullif(count(earn_points), 0) AS DOUBLE) AS mean_earn_points,
    round(stddev_samp(earn_points), 6) + 0.0 AS sd_earn_points,
    CAST(count(earn_count) AS BIGINT) AS hours_count,
    CAST(sum(earn_count) // nullif(count(earn_count), 0) AS DOUBLE) AS mean_earn_count,
    round(stddev_samp(earn_count), 6) + 0.0 AS sd_earn_count
FROM hourly GROUP BY member_id"""

EXPIRY_OVERLAP_INSTANTS_SQL = f"""WITH {_CHAIN},
a AS (SELECT member_id, ts, CAST(count(*) AS BIGINT) AS activity_rows FROM events GROUP BY 1, 2),
x AS (SELECT member_id, ts, CAST(count(*) AS BIGINT) AS expiry_rows FROM expiries GROUP BY 1, 2)
SELECT a.member_id, a.ts, activity_rows, expiry_rows, activity_rows * expiry_rows AS merged_rows
FROM a JOIN x ON a.member_id = x.member_id AND a.ts = x.ts"""

CROSSED_LOCATION_KEYS_SQL = f"""WITH {_CHAIN}
SELECT local_hour_ts, member_id, initiated_by, terminal_id, CAST(count(*) AS BIGINT) AS hourly_rows,
    CAST(count(location_id) AS BIGINT) AS located_rows,
    CAST(count(*) * count(location_id) AS BIGINT) AS report_rows
FROM hourly WHERE initiated_by IS NOT NULL AND terminal_id IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(location_id) >= 2"""

UNFLAGGED_REPORT_ROWS_SQL = f"""{_REPORT_CHAIN}
SELECT CASE WHEN member_id IS NULL THEN 'null_member' WHEN initiated_by IS NULL THEN 'null_initiator'
            WHEN terminal_id IS NULL THEN 'null_terminal' ELSE 'no_located_partner' END AS reason,
    CAST(count(*) AS BIGINT) AS report_rows
FROM report WHERE earn_points_flag IS NULL GROUP BY 1"""

MULTI_IDENTIFIED_TRANSACTIONS_SQL = f"""WITH {_CHAIN}
SELECT id, member_id, transaction_type_id, points, CAST(count(*) AS BIGINT) AS match_count,
    CAST(count(DISTINCT id_type_id) AS BIGINT) AS distinct_id_types
FROM identified GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

UNIDENTIFIED_ACTIVITY_SQL = f"""WITH {_CHAIN}
SELECT a.member_id, CAST(count(CASE WHEN transaction_type_id = 24 THEN 1 END) AS BIGINT) AS unidentified_earns,
    CAST(count(CASE WHEN transaction_type_id = 26 THEN 1 END) AS BIGINT) AS unidentified_redeems,
    CAST(sum(CASE WHEN transaction_type_id = 24 THEN points END) AS BIGINT) AS unidentified_earn_points
FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM transaction_id_types t WHERE t.member_id = a.member_id AND t.transaction_id = a.id)
GROUP BY a.member_id"""

LEDGER_VALIDATION_SQL = f"""
SELECT p.*, CASE
    WHEN p.status IS NULL THEN 'null_status'
    WHEN t.transaction_type_id IS NULL THEN 'unknown_type'
    WHEN p.points IS NULL AND p.transaction_type_id IN (24, 26, 28) THEN 'null_points'
    WHEN t.points_sign IN (1, -1) AND p.points * t.points_sign < 0 THEN 'sign_mismatch'
    END AS reason
FROM point_transactions p LEFT JOIN transaction_types t ON p.transaction_type_id = t.transaction_type_id"""

IDENTIFICATION_MISMATCHES_SQL = f"""WITH {_CHAIN}
SELECT * FROM (
    SELECT i.transaction_id, i.member_id, i.id_type_id, l.member_id AS ledger_member_id,
        CASE WHEN l.id IS NULL THEN 'unknown_transaction'
             WHEN i.member_id IS DISTINCT FROM l.member_id OR i.member_id IS NULL OR l.member_id IS NULL
             THEN 'member_mismatch' END AS reason
    FROM transaction_id_types i LEFT JOIN ledger l ON i.transaction_id = l.id)
WHERE reason IS NOT NULL"""

PLACE_VALIDATION_SQL = f"""WITH {_CHAIN}
SELECT * FROM (
    SELECT g.id, g.member_id, g.ts, g.transaction_type_id, g.status, g.location_id, g.terminal_id,
        CASE WHEN l.location_id IS NULL THEN 'unknown_location'
             WHEN CAST(g.ts + INTERVAL 3 HOUR AS DATE) < l.opened_on
               OR (l.closed_on IS NOT NULL AND CAST(g.ts + INTERVAL 3 HOUR AS DATE) > l.closed_on)
             THEN 'location_not_open'
             WHEN g.terminal_id IS NOT NULL AND t.terminal_id IS NULL THEN 'unknown_till'
             WHEN g.terminal_id IS NOT NULL AND g.ts < t.installed_at THEN 'till_not_installed'
             WHEN g.terminal_id IS NOT NULL AND t.retired_at IS NOT NULL AND g.ts >= t.retired_at
             THEN 'till_retired' END AS reason
    FROM ledger g
    LEFT JOIN locations l ON g.location_id = l.location_id
    LEFT JOIN terminals t ON g.location_id = t.location_id AND g.terminal_id = t.terminal_id
    WHERE g.location_id IS NOT NULL)
WHERE reason IS NOT NULL"""

RAPID_MEMBERS_SQL = f"""WITH {_CHAIN}, rapid AS ({RAPID_TRANSACTIONS_SQL.split(_CHAIN, 1)[1].strip()})
SELECT member_id, CAST(count(*) AS BIGINT) AS rapid_events,
    CAST(count(DISTINCT date_trunc('hour', ts)) AS BIGINT) AS rapid_hours,
    min(ts) AS first_rapid_ts, max(ts) AS last_rapid_ts
FROM rapid WHERE rapid_flag = 1 GROUP BY member_id"""

LOCATION_ANOMALY_SCORES_SQL = f"""WITH {_CHAIN},
per_loc AS (SELECT local_hour_ts, location_id, CAST(sum(earn_points) AS BIGINT) AS earn_points
            FROM hourly WHERE location_id IS NOT NULL GROUP BY 1, 2),
z AS (SELECT *, (earn_points - (sum(earn_points) OVER w // count(earn_points) OVER w))
                / nullif(stddev_samp(earn_points) OVER w, 0) AS earn_points_z
      FROM per_loc WINDOW w AS (PARTITION BY location_id ORDER BY local_hour_ts
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT *, {_flag("earn_points", 2.0, "flat", None)}
      FROM z WINDOW w AS (PARTITION BY location_id ORDER BY local_hour_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT local_hour_ts, location_id, earn_points, round(earn_points_z, 6) + 0.0 AS earn_points_z, earn_points_flag
FROM f"""

TERMINAL_ANOMALY_SCORES_SQL = f"""WITH {_CHAIN},
per_till AS (SELECT local_hour_ts, location_id, terminal_id, CAST(sum(earn_count) AS BIGINT) AS earn_count
             FROM hourly WHERE location_id IS NOT NULL AND terminal_id IS NOT NULL GROUP BY 1, 2, 3),
z AS (SELECT *, (earn_count - (sum(earn_count) OVER w // count(earn_count) OVER w))
                / nullif(stddev_samp(earn_count) OVER w, 0) AS earn_count_z
      FROM per_till WINDOW w AS (PARTITION BY location_id, terminal_id ORDER BY local_hour_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f AS (SELECT *, {_flag("earn_count", 3.0, "flat_and_max", 1.0)}
      FROM z WINDOW w AS (PARTITION BY location_id, terminal_id ORDER BY local_hour_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT local_hour_ts, location_id, terminal_id, earn_count, round(earn_count_z, 6) + 0.0 AS earn_count_z,
    earn_count_flag
FROM f"""


ANOMALY_REPORT_POINT_IN_TIME_SQL = ANOMALY_REPORT_SQL.replace(
    "FROM point_transactions) WHERE rn = 1",
    f"FROM point_transactions WHERE ingested_at <= TIMESTAMP '{REPORT_AS_OF:%Y-%m-%d %H:%M:%S}') WHERE rn = 1",
)

EVENT_TIMELINE_SQL = f"""{_REPORT_CHAIN}
SELECT ts, member_id, location_id, initiated_by, terminal_id, transaction_type_id, earn_points, redeem_points,
    earn_count, redeem_count
FROM events WHERE member_id IN (SELECT member_id FROM report WHERE earn_points_flag = 1)"""


# Latest delivery of every id in each load, beside the one that it replaces.
LEDGER_DAILY_LOAD_SQL = """WITH loads AS (
    SELECT *, CAST(ingested_at AS DATE) AS load_date,
        row_number() OVER (PARTITION BY id, CAST(ingested_at AS DATE) ORDER BY ingested_at DESC) AS rn
    FROM point_transactions
),
steps AS (
    SELECT id, load_date, ts, (member_id, ts, transaction_type_id, status, points, location_id, initiated_by,
        terminal_id, reference_no) AS content,
        lag(ts) OVER w AS old_ts, lag((member_id, ts, transaction_type_id, status, points, location_id, initiated_by,
        terminal_id, reference_no)) OVER w AS old_content, lag(id) OVER w AS old_id
    FROM loads WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY load_date)
),
dates AS (
    SELECT load_date, CAST(ts AS DATE) AS d FROM steps UNION
    SELECT load_date, CAST(old_ts AS DATE) FROM steps WHERE old_id IS NOT NULL
),
per_load AS (
    SELECT load_date, count_if(old_id IS NULL) AS new_ids, count(old_id) AS replaced_ids,
        count_if(old_id IS NOT NULL AND content IS DISTINCT FROM old_content) AS corrected_ids
    FROM steps GROUP BY load_date
)
SELECT load_date, (SELECT count(*) FROM loads l WHERE l.load_date = p.load_date) AS deliveries,
    CAST(new_ids AS BIGINT) AS new_ids, replaced_ids, CAST(corrected_ids AS BIGINT) AS corrected_ids,
    CAST(sum(new_ids) OVER (ORDER BY load_date) AS BIGINT) AS ledger_ids,
    (SELECT count(*) FROM dates d WHERE d.load_date = p.load_date) AS touched_dates
FROM per_load p"""

LINKED_MEMBER_GROUPS_SQL = f"""WITH RECURSIVE {_CHAIN},
links AS (
    SELECT t.member_id AS a, l.member_id AS b FROM transaction_id_types t JOIN ledger l ON l.id = t.transaction_id
    WHERE t.member_id <> l.member_id
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a AS member_id, a AS other FROM both_ways UNION
            SELECT r.member_id, e.b FROM reached r JOIN both_ways e ON e.a = r.other)
SELECT member_id, min(other) AS group_id, count(*) AS group_members,
    (SELECT count(*) FROM both_ways e WHERE e.a = r.member_id) AS direct_links
FROM reached r GROUP BY member_id"""

ALERT_CASES_SQL = f"""{_REPORT_CHAIN},
hours AS (
    SELECT member_id, local_hour_ts, {", ".join(f"max({s.flag_col}) AS {s.flag_col}" for s in SIGNALS)}
    FROM report GROUP BY 1, 2 HAVING {" OR ".join(f"max({s.flag_col}) = 1" for s in SIGNALS)}
),
begun AS (
    SELECT *, CASE WHEN local_hour_ts - lag(local_hour_ts) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
    FROM hours WINDOW w AS (PARTITION BY member_id ORDER BY local_hour_ts)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY member_id ORDER BY local_hour_ts) AS nth FROM begun),
signals AS (
    SELECT member_id, nth, min(local_hour_ts) AS first_hour, max(local_hour_ts) AS last_hour, count(*) AS flagged_hours,
        CAST({" + ".join(f"max({s.flag_col})" for s in SIGNALS)} AS INTEGER) AS signals
    FROM numbered GROUP BY 1, 2
),
places AS (
    SELECT n.member_id, n.nth, count(DISTINCT h.location_id) AS locations,
        CAST(sum(h.earn_points) AS BIGINT) AS earn_points, CAST(sum(h.redeem_points) AS BIGINT) AS redeem_points
    FROM numbered n JOIN hourly h ON h.member_id = n.member_id AND h.local_hour_ts = n.local_hour_ts GROUP BY 1, 2
)
SELECT member_id, first_hour, last_hour, flagged_hours, signals, locations, earn_points, redeem_points
FROM signals JOIN places USING (member_id, nth)"""

COLD_START_ALERTS_SQL = f"""WITH {_CHAIN}, {_ZSCORES},
both_signals AS (
    SELECT hour_ts, member_id, location_id, initiated_by, terminal_id, 'earn_points' AS signal, earn_points AS value,
        count(earn_points_z) OVER w AS scores FROM zscored WINDOW w AS ({_HISTORY})
    UNION ALL
    SELECT hour_ts, member_id, location_id, initiated_by, terminal_id, 'redeem_points', abs(redeem_points),
        count(redeem_points_z) OVER w FROM zscored WINDOW w AS ({_HISTORY})
),
ranked AS (
    SELECT signal, value, count(*) OVER (PARTITION BY signal ORDER BY value) AS up_to,
        count(*) OVER (PARTITION BY signal) AS total
    FROM both_signals WHERE value IS NOT NULL
),
limits AS (SELECT signal, min(value) AS limit_value FROM ranked WHERE up_to * 100 >= total * 99 GROUP BY signal)
SELECT hour_ts, member_id, location_id, initiated_by, terminal_id, signal, value, limit_value
FROM both_signals JOIN limits USING (signal) WHERE value > limit_value AND scores < 6"""


BALANCE_OVERDRAFTS_SQL = f"""WITH {_CHAIN},
instants AS (
    SELECT member_id, ts, sum(coalesce(points, 0)) AS change,
        sum(CASE WHEN transaction_type_id = 26 THEN coalesce(points, 0) ELSE 0 END) AS redeemed
    FROM ledger WHERE status = 1 GROUP BY 1, 2
),
balances AS (SELECT *, sum(change) OVER (PARTITION BY member_id ORDER BY ts) AS balance,
    lead(ts) OVER (PARTITION BY member_id ORDER BY ts) AS next_ts FROM instants),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY ts)
        - row_number() OVER (PARTITION BY member_id, balance < 0 ORDER BY ts) AS island FROM balances
),
runs AS (
    SELECT member_id, min(ts) AS started_at, max_by(next_ts, ts) AS ended_at, max(ts) AS last_ts,
        CAST(min(balance) AS BIGINT) AS lowest_balance, CAST(-sum(redeemed) AS BIGINT) AS redeemed_points
    FROM islands WHERE balance < 0 GROUP BY member_id, island
)
SELECT member_id, started_at, (SELECT min(ts) FROM instants i WHERE i.member_id = r.member_id AND i.ts > r.last_ts) AS ended_at,
    lowest_balance, redeemed_points,
    CAST((SELECT coalesce(sum(points), 0) FROM ledger l WHERE l.member_id = r.member_id AND l.transaction_type_id = 24
          AND l.status = 2 AND l.ts <= r.started_at) AS BIGINT) AS reversed_points
FROM runs r"""

_USUAL = "\n    UNION ALL\n".join(
    f"    SELECT member_id, '{s.measure}' AS signal, {s.k} AS k, "
    f"avg({f'abs({s.measure})' if s.absolute else s.measure}) AS usual_value FROM hourly GROUP BY member_id"
    for s in SIGNALS
)
TIER_PEER_OUTLIERS_SQL = f"""WITH {_corrected_chain()},
usual AS (
{_USUAL}
),
tiered AS (
    SELECT u.*, nullif(lower(trim(m.tier, ' \t\n\v\f\r\x85\xa0\u2003\u3000')), '') AS tier
    FROM usual u LEFT JOIN members m USING (member_id) WHERE usual_value IS NOT NULL
),
compared AS (
    SELECT *, count(*) OVER w AS peers, avg(usual_value) OVER w AS peer_mean, stddev_samp(usual_value) OVER w AS peer_sd
    FROM tiered WINDOW w AS (PARTITION BY tier, signal)
)
SELECT member_id, signal, tier, round(usual_value, 6) AS usual_value, peers, round(peer_mean, 6) AS peer_mean,
    round(peer_sd, 6) AS peer_sd,
    CASE WHEN usual_value - peer_mean > k * peer_sd + 1e-9 THEN 1 ELSE 0 END AS outlier
FROM compared"""

BACK_TO_BACK_CARDS_SQL = f"""WITH {_CHAIN},
served AS (
    SELECT member_id, location_id, terminal_id, ts, CAST(ts + INTERVAL 3 HOUR AS DATE) AS d,
        dense_rank() OVER (PARTITION BY location_id, terminal_id, CAST(ts + INTERVAL 3 HOUR AS DATE) ORDER BY ts) AS nth
    FROM activity WHERE location_id IS NOT NULL AND terminal_id IS NOT NULL AND initiated_by <> 100
),
meetings AS (
    SELECT least(a.member_id, b.member_id) AS member_id, greatest(a.member_id, b.member_id) AS other_member_id,
        a.d, a.location_id, a.terminal_id, a.ts AS first_ts, b.ts AS last_ts
    FROM served a JOIN served b ON a.location_id = b.location_id AND a.terminal_id = b.terminal_id AND a.d = b.d
     AND a.member_id <> b.member_id AND b.nth - a.nth IN (0, 1) AND b.ts - a.ts <= INTERVAL 5 MINUTE
),
days AS (SELECT member_id, count(DISTINCT d) AS n FROM served GROUP BY 1)
SELECT m.member_id, m.other_member_id, count(DISTINCT d) AS meeting_days, count(DISTINCT (location_id, terminal_id)) AS tills,
    min(first_ts) AS first_ts, max(last_ts) AS last_ts, round(count(DISTINCT d) / least(any_value(x.n), any_value(y.n)), 6) AS day_share
FROM meetings m JOIN days x ON x.member_id = m.member_id JOIN days y ON y.member_id = m.other_member_id
GROUP BY 1, 2 HAVING count(DISTINCT d) >= 2"""

_FIRST_JUDGED = REPORT_AS_OF - timedelta(days=61)
SILENT_LOCATIONS_SQL = f"""WITH {_CHAIN},
located AS (
    SELECT location_id, ts, date_trunc('hour', ts) AS hour FROM ledger
    WHERE location_id IS NOT NULL AND ts < TIMESTAMP '{REPORT_AS_OF}' AND CAST(ts AS DATE) >= DATE '{FIRST_DATE}'
),
counts AS (SELECT location_id, hour, count(*) AS n FROM located GROUP BY 1, 2),
grid AS (
    SELECT location_id, hour FROM (SELECT DISTINCT location_id FROM located),
        generate_series(TIMESTAMP '{_FIRST_JUDGED}', TIMESTAMP '{REPORT_AS_OF - timedelta(hours=1)}', INTERVAL 1 HOUR) AS s(hour)
),
silent AS (
    SELECT g.*, (SELECT coalesce(sum(n), 0) / 4 FROM counts c WHERE c.location_id = g.location_id
                 AND c.hour IN (g.hour - INTERVAL 7 DAY, g.hour - INTERVAL 14 DAY, g.hour - INTERVAL 21 DAY, g.hour - INTERVAL 28 DAY)) AS expected,
        g.hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY g.location_id ORDER BY g.hour) AS island
    FROM grid g ANTI JOIN counts c ON c.location_id = g.location_id AND c.hour = g.hour
)
SELECT location_id, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS silent_hours,
    round(sum(expected), 6) AS expected_transactions,
    (SELECT max(ts) FROM located l WHERE l.location_id = s.location_id AND l.ts < min(s.hour)) AS last_ts
FROM silent s GROUP BY location_id, island HAVING sum(expected) >= 10"""

BACKTEST_AS_OF = datetime(2026, 9, 1)
_KNOWN_CHAIN = (
    _corrected_chain()
    .replace(FIRST_DATE, (BACKTEST_AS_OF.date() - timedelta(days=89)).isoformat())
    .replace("FROM point_transactions)", f"FROM point_transactions WHERE ingested_at <= TIMESTAMP '{BACKTEST_AS_OF}')")
)
ALERT_BACKTEST_SQL = f"""WITH {_KNOWN_CHAIN}, {_EXACT_ZSCORES}, {_FLAGS},
outcome AS (
    SELECT id, status FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn
                            FROM point_transactions) WHERE rn = 1
),
booked AS (
    SELECT date_trunc('hour', ts) AS hour_ts, member_id, location_id, initiated_by, terminal_id,
        coalesce(bool_or(o.status = 2), false) AS reversed
    FROM activity JOIN outcome o USING (id) GROUP BY 1, 2, 3, 4, 5
),
cases AS (
    SELECT f.*, b.reversed FROM flagged f JOIN booked b
      ON f.hour_ts = b.hour_ts AND f.member_id = b.member_id AND f.location_id IS NOT DISTINCT FROM b.location_id
     AND f.initiated_by IS NOT DISTINCT FROM b.initiated_by AND f.terminal_id IS NOT DISTINCT FROM b.terminal_id
),
totals AS (
""" + "\n    UNION ALL\n".join(
    f"    SELECT '{name}' AS signal, count(*) AS hourly_rows, CAST(count_if(reversed) AS BIGINT) AS reversed_rows, "
    f"CAST(count_if({test}) AS BIGINT) AS flagged_rows, "
    f"CAST(count_if(({test}) AND reversed) AS BIGINT) AS flagged_reversed_rows FROM cases"
    for name, test in [*((s.measure, f"{s.flag_col} = 1") for s in SIGNALS), ("any", _ANY_FLAG)]
) + """
)
SELECT *, round(flagged_reversed_rows / nullif(flagged_rows, 0), 6) AS alert_precision,
    round(flagged_reversed_rows / nullif(reversed_rows, 0), 6) AS alert_recall
FROM totals"""


FLAGGED_POINTS_TRACE_SQL = f"""WITH {_corrected_chain()}, {_EXACT_ZSCORES}, {_FLAGS},
moved AS (
    SELECT *, points > 0 AS credit, abs(points) AS amount,
        CAST(sum(abs(points)) OVER (PARTITION BY member_id, points > 0 ORDER BY ts, id) AS BIGINT) AS last_point
    FROM ledger WHERE status = 1 AND points <> 0
),
earns AS (
    SELECT m.* FROM moved m SEMI JOIN (SELECT * FROM flagged WHERE earn_points_flag = 1) f
      ON date_trunc('hour', m.ts) = f.hour_ts AND m.member_id = f.member_id AND m.location_id IS NOT DISTINCT FROM f.location_id
     AND m.initiated_by IS NOT DISTINCT FROM f.initiated_by AND m.terminal_id IS NOT DISTINCT FROM f.terminal_id
    WHERE credit AND transaction_type_id = 24
),
spent AS (
    SELECT e.member_id, e.id AS earn_id, d.id AS debit_id, d.transaction_type_id AS debit_type_id, d.ts AS debit_ts,
        d.location_id AS debit_location_id,
        least(e.last_point, d.last_point) - greatest(e.last_point - e.amount, d.last_point - d.amount) AS points
    FROM earns e JOIN moved d ON NOT d.credit AND e.member_id = d.member_id
     AND d.last_point > e.last_point - e.amount AND d.last_point - d.amount < e.last_point
)
SELECT * FROM spent
UNION ALL
SELECT e.member_id, e.id, NULL, NULL, NULL, NULL, any_value(e.amount) - coalesce(sum(s.points), 0)
FROM earns e LEFT JOIN spent s ON e.id = s.earn_id GROUP BY e.member_id, e.id
HAVING any_value(e.amount) > coalesce(sum(s.points), 0)"""


def _alerts_of_night(night: date) -> str:
    """Alerts of the corrected report on what was known at the start of ``night``."""
    chain = (
        _corrected_chain()
        .replace(FIRST_DATE, (night - timedelta(days=89)).isoformat())
        .replace("FROM point_transactions)", f"FROM point_transactions WHERE ingested_at <= TIMESTAMP '{night} 00:00:00')")
    )
    alerts = "\n    UNION ALL ".join(
        f"SELECT hour_ts, member_id, location_id, initiated_by, terminal_id, '{s.measure}' AS signal FROM flagged WHERE {s.flag_col} = 1"
        for s in SIGNALS
    )
    return f"SELECT DATE '{night}' AS run_date, * FROM (WITH {chain}, {_EXACT_ZSCORES}, {_FLAGS}\n    {alerts})"


_ALERT = "hour_ts, member_id, location_id, initiated_by, terminal_id, signal"
_NIGHTS = [REPORT_AS_OF.date() - timedelta(days=n) for n in range(6, -1, -1)]
NIGHTLY_ALERT_FEED_SQL = f"""WITH alerts AS MATERIALIZED (
{" UNION ALL ".join(map(_alerts_of_night, _NIGHTS))}
),
neighbours AS (
    SELECT *, lag(run_date) OVER w AS before, lead(run_date) OVER w AS after
    FROM alerts WINDOW w AS (PARTITION BY {_ALERT} ORDER BY run_date)
)
SELECT run_date, 'raised' AS change, {_ALERT} FROM neighbours WHERE before IS NULL OR before < run_date - 1
UNION ALL
SELECT CAST(run_date + 1 AS DATE), 'withdrawn', {_ALERT} FROM neighbours
WHERE run_date < DATE '{_NIGHTS[-1]}' AND (after IS NULL OR after > run_date + 1) AND CAST(hour_ts AS DATE) >= run_date + 1 - 89"""


def all_statements() -> dict[str, str]:
    """Query name -> statement, for every job with a statement here."""
    out = {
        "hourly_activity": HOURLY_ACTIVITY_SQL,
        "activity_events": ACTIVITY_EVENTS_SQL,
        "expiry_events": EXPIRY_EVENTS_SQL,
        "merge_expiries": MERGE_EXPIRIES_SQL,
        "zscores": ZSCORES_SQL,
        "flags": FLAGS_SQL,
        "anomaly_report": ANOMALY_REPORT_SQL,
        "attach_flags": ANOMALY_REPORT_SQL,
        "member_summary": MEMBER_SUMMARY_SQL,
        "daily_flag_counts": DAILY_FLAG_COUNTS_SQL,
        "rapid_transactions": RAPID_TRANSACTIONS_SQL,
        "previous_hour": PREVIOUS_HOUR_SQL,
        "ledger_current_state": LEDGER_CURRENT_STATE_SQL,
        "eligible_transactions": ELIGIBLE_TRANSACTIONS_SQL,
        "with_id_type": WITH_ID_TYPE_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "location_activity_daily": LOCATION_ACTIVITY_DAILY_SQL,
    }
    out.update(
        {
            "ledger_rows": LEDGER_ROWS_SQL,
            "identification_rows": IDENTIFICATION_ROWS_SQL,
            "lookback_window": LOOKBACK_WINDOW_SQL,
            "local_time": LOCAL_TIME_SQL,
            "off_hours_transactions": OFF_HOURS_TRANSACTIONS_SQL,
            "offhour_running": OFFHOUR_RUNNING_SQL,
            "merge_expiries_union": MERGE_EXPIRIES_UNION_SQL,
            "offhour_per_hour": OFFHOUR_PER_HOUR_SQL,
            "running_stats": RUNNING_STATS_SQL,
            "zscores_exact_mean": ZSCORES_EXACT_MEAN_SQL,
            "attach_flags_own_row": ATTACH_FLAGS_OWN_ROW_SQL,
            "anomaly_report_corrected": ANOMALY_REPORT_CORRECTED_SQL,
            "signal_flags": SIGNAL_FLAGS_SQL,
            "member_totals": MEMBER_TOTALS_SQL,
            "member_flag_counts": MEMBER_FLAG_COUNTS_SQL,
            "flagged_report": FLAGGED_REPORT_SQL,
            "flagged_members": FLAGGED_MEMBERS_SQL,
            "flagged_member_summary": FLAGGED_MEMBER_SUMMARY_SQL,
            "member_investigation": MEMBER_INVESTIGATION_SQL,
            "hourly_timeline": HOURLY_TIMELINE_SQL,
            "daily_alerts": DAILY_ALERTS_SQL,
            "member_risk_ranking": MEMBER_RISK_RANKING_SQL,
            "location_flag_rates": LOCATION_FLAG_RATES_SQL,
            "signal_fire_rates": SIGNAL_FIRE_RATES_SQL,
            "score_diagnostics": SCORE_DIAGNOSTICS_SQL,
            "signal_warmup_status": SIGNAL_WARMUP_STATUS_SQL,
            "member_activity_baseline": MEMBER_ACTIVITY_BASELINE_SQL,
            "expiry_overlap_instants": EXPIRY_OVERLAP_INSTANTS_SQL,
            "crossed_location_keys": CROSSED_LOCATION_KEYS_SQL,
            "unflagged_report_rows": UNFLAGGED_REPORT_ROWS_SQL,
            "multi_identified_transactions": MULTI_IDENTIFIED_TRANSACTIONS_SQL,
            "unidentified_activity": UNIDENTIFIED_ACTIVITY_SQL,
            "ledger_validation": LEDGER_VALIDATION_SQL,
            "identification_mismatches": IDENTIFICATION_MISMATCHES_SQL,
            "place_validation": PLACE_VALIDATION_SQL,
            "rapid_members": RAPID_MEMBERS_SQL,
            "location_anomaly_scores": LOCATION_ANOMALY_SCORES_SQL,
            "terminal_anomaly_scores": TERMINAL_ANOMALY_SCORES_SQL,
            "anomaly_report_point_in_time": ANOMALY_REPORT_POINT_IN_TIME_SQL,
            "event_timeline": EVENT_TIMELINE_SQL,
            "ledger_daily_load": LEDGER_DAILY_LOAD_SQL,
            "linked_member_groups": LINKED_MEMBER_GROUPS_SQL,
            "alert_cases": ALERT_CASES_SQL,
            "cold_start_alerts": COLD_START_ALERTS_SQL,
            "alert_backtest": ALERT_BACKTEST_SQL,
            "nightly_alert_feed": NIGHTLY_ALERT_FEED_SQL,
            "flagged_points_trace": FLAGGED_POINTS_TRACE_SQL,
            "back_to_back_cards": BACK_TO_BACK_CARDS_SQL,
            "silent_locations": SILENT_LOCATIONS_SQL,
            "balance_overdrafts": BALANCE_OVERDRAFTS_SQL,
            "tier_peer_outliers": TIER_PEER_OUTLIERS_SQL,
        }
    )
    for s in SIGNALS:
        out[f"flag_{s.measure}"] = flag_signal_sql(s.measure)
    return out


__all__ = ["all_statements", "FIRST_DATE"]
