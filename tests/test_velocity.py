"""Gap anomalies against plain whole-history windows (brute force)."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of
from ledgerwatch.config import DIMS
from ledgerwatch.operators.velocity import GAP_COLUMNS
from ledgerwatch.plans import jobs


def test_gap_anomalies_equal_whole_history_windows(spark, sf0001):
    gaps = jobs.activity_gaps(spark, sf0001)
    order = [F.col(c).asc_nulls_first() for c in ("local_date", "local_hour_ts", *DIMS, "previous_hour_ts")]
    w = Window.partitionBy("member_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col("hours_since_previous")
    mean = (F.sum(x).over(w) / F.count(x).over(w)).cast("long").cast("double")
    sd = F.stddev_samp(x).over(w)
    z = gaps.withColumn("gap_z", F.when(x.isNotNull() & (sd != 0), (x - mean) / sd))
    zsd = F.stddev_samp("gap_z").over(w)
    test = F.abs(F.col("gap_z") - F.avg("gap_z").over(w)) > F.lit(3.0) * zsd + F.lit(1e-9)
    want = z.withColumn("gap_flag", F.when(zsd <= 1e-9, 0).when(test, 1).otherwise(0).cast("int"))
    got = jobs.gap_anomalies(spark, sf0001)
    cols = [*GAP_COLUMNS, "gap_z", "gap_flag"]
    g, e = rows_of(got.select(*cols).collect()), rows_of(want.select(*cols).collect())
    assert len(g) == len(e) > 0
    assert g == e
    assert any(r[-1] == 1 for r in e)
