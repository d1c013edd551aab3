"""Streaming views against the batch operators over the same deliveries.

The ledger is split into several files in arrival order (by ``ingested_at``),
so the stream sees corrections and late deliveries in later micro-batches.
Each maintained view must equal the batch view of the whole ledger.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from builders import ids
from builders import ledger as deliveries
from conftest import rows_of
from ledgerwatch.operators import ledger
from ledgerwatch.sources import Export
from ledgerwatch.sources.schemas import LEDGER_COLUMNS
from ledgerwatch.streaming import jobs as streams

PARTS = 3


@pytest.fixture(scope="module")
def arrivals(sf0001, tmp_path_factory) -> str:
    """The smallest export with its ledger split into arrival-ordered files."""
    folder = tmp_path_factory.mktemp("arrivals")
    table = pq.read_table(os.path.join(sf0001, "point_transactions.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("ingested_at", "ascending"), ("id", "ascending")]))
    step = -(-table.num_rows // PARTS)
    for i in range(PARTS):
        pq.write_table(table.slice(i * step, step), str(folder / f"point_transactions_{i}.parquet"))
    for name in ("transaction_id_types", "transaction_types", "locations", "terminals"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), str(folder / f"{name}.parquet"))
    return str(folder)


def batch_inputs(spark, sf0001):
    ex = Export(spark, sf0001)
    return ledger.current_state(ex.ledger()), ex.identifications()


def same(got, want):
    cols = want.columns
    g, w = rows_of(got.select(*cols).collect()), rows_of(want.collect())
    assert len(g) == len(w)
    assert g == w


def test_current_state_stream_equals_batch_merge(spark, sf0001, arrivals):
    current, _ = batch_inputs(spark, sf0001)
    same(streams.ledger_current_state_stream(spark, arrivals, files_per_batch=1), current.select(*LEDGER_COLUMNS))


def test_hourly_stream_equals_batch_hourly(spark, sf0001, arrivals):
    current, ids = batch_inputs(spark, sf0001)
    same(streams.hourly_activity_stream(spark, arrivals, files_per_batch=1), streams.hourly_view(current, ids))


def test_rapid_stream_equals_batch_marks(spark, sf0001, arrivals):
    current, ids = batch_inputs(spark, sf0001)
    same(streams.rapid_transactions_stream(spark, arrivals, files_per_batch=1), streams.rapid_view(current, ids))


def test_flag_stream_equals_batch_flags(spark, sf0001, arrivals):
    current, ids = batch_inputs(spark, sf0001)
    same(streams.anomaly_flags_stream(spark, arrivals, files_per_batch=1), streams.flags_view(current, ids))


def test_small_batch_reads_only_the_parts_of_its_keys(spark, tmp_path):
    log = str(tmp_path / "log")
    streams._add(deliveries(spark, [{"id": i, "ts": "2026-09-01 10:00:00"} for i in range(500)]), log, "id")
    found = streams._of(spark.createDataFrame([(7,)], "id long"), log, "id")
    assert [r["id"] for r in found.collect()] == [7]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "part#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_run_takes_all_arrived_files_in_one_batch(spark, tmp_path):
    # Every file names the same member, whose history each batch computes anew.
    for i in range(4):
        rows = deliveries(spark, [{"id": i, "ts": f"2026-09-01 1{i}:00:00"}])
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "point_transactions.parquet"))
    ids(spark, []).write.parquet(str(tmp_path / "transaction_id_types.parquet"))
    root = str(tmp_path / "stream")
    assert streams.hourly_activity_stream(spark, str(tmp_path), root).count() == 4
    assert spark.read.parquet(f"{root}/view/keys").select("version").distinct().count() == 1


def test_owners_of_an_id_come_with_its_latest_delivery(spark):
    """Made-up deliveries: a copy, bookings moved to other members, and missing members."""
    rows = [{"id": i, "member_id": m, "ts": "2026-09-01 10:00:00", "ingested_at": datetime(2026, 9, day)} for i, m, day in
            ((1, 5, 1), (1, 5, 1), (1, 6, 2), (1, None, 3), (2, 7, 1), (3, None, 1))]
    latest = ledger.current_state(deliveries(spark, rows), owners=True)
    found = {r["id"]: (r["member_id"], sorted(r["owners"])) for r in latest.collect()}
    assert found == {1: (None, [5, 6]), 2: (7, [7]), 3: (None, [])}
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    prepared = latest._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Join" not in plan and prepared.count("Exchange hash") == prepared.count("Sort [") == 1


def test_stream_follows_a_transaction_to_other_members(spark, tmp_path):
    """Made-up deliveries, of which the first file names no member at all."""
    steps = (
        [(1, None), (2, None)],
        [(1, 5), (2, 5), (3, 5), (4, 6)],
        [(1, 6), (4, None), (4, None)],
        [(5, 6), (6, 6)],
    )
    ids(spark, [(1, 5, 4), (1, 6, 4)]).write.parquet(str(tmp_path / "transaction_id_types.parquet"))
    root, told = str(tmp_path / "stream"), []
    for day, step in enumerate(steps, start=1):
        told += [{"id": i, "member_id": m, "ts": f"2026-09-01 10:0{i}:00", "ingested_at": datetime(2026, 9, day)} for i, m in step]
        new = deliveries(spark, told[-len(step):])
        new.coalesce(1).write.mode("append").parquet(str(tmp_path / "point_transactions.parquet"))
        view = streams.rapid_transactions_stream(spark, str(tmp_path), root)
    current = ledger.current_state(deliveries(spark, told))
    want = streams.rapid_view(current, ids(spark, [])).where("member_id is not null")
    same(view, want)
    assert {r["member_id"]: r["rapid_flag"] for r in view.collect()} == {5: 0, 6: 1}
