"""How likely an hour of activity is to be reversed, learned from past reversals."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import REVERSED
from ..functions import hour_floor, ntz_literal
from ..tables import growing
from .hourly import HOURLY_KEY

#: Days since an hour's newest delivery are told apart in steps of this many, up to the last step.
_DAYS_PER_STEP = 3
_STEPS = 11
#: Transactions of an average member that are added to each member's own record.
_PRIOR_TRANSACTIONS = 20
#: Risks are given in millionths, which bounds the number of different ones.
_PARTS = 1_000_000


def cases(activity: DataFrame, known_ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Hourly rows with an earn or redemption, and what was known of them at ``as_of``.

    Reversals follow a delivery within weeks, so its age tells most.  The others
    are how much happened in the hour and how often the member's transactions
    were reversed before.
    """
    hours = activity.withColumn("hour_ts", hour_floor("ts")).groupBy(*HOURLY_KEY).agg(
        F.log1p(F.count("*")).alias("transactions"),
        F.log1p(F.sum(F.abs(F.coalesce("points", F.lit(0))))).alias("points"),
        F.max("ingested_at").alias("newest"),
    )
    age = F.datediff(ntz_literal(as_of), F.col("newest"))
    step = F.least(F.floor(age / _DAYS_PER_STEP), F.lit(_STEPS))
    aged = hours.select("*", *((step == i).cast("double").alias(f"age_{i}") for i in range(_STEPS))).drop("newest")
    reversed_before = F.count_if(F.col("status") == REVERSED) / (F.count("*") + _PRIOR_TRANSACTIONS)
    record = known_ledger.groupBy("member_id").agg(reversed_before.alias("record"))
    return aged.join(growing(record), "member_id")


def reversal_risk(past: DataFrame, present: DataFrame) -> DataFrame:
    """The present cases with their risk and its rank, by a logistic regression on the past ones.

    ``past`` also says which cases were ``reversed`` (0 or 1).  Without a case of
    either outcome to learn from, all get the same risk.  ``past`` and ``present``
    are read more than once.
    """
    features = [c for c in present.columns if c not in HOURLY_KEY]
    n, hits = past.agg(F.count("*"), F.coalesce(F.sum("reversed"), F.lit(0))).first()
    if 0 < hits < n:
        vectors = VectorAssembler(inputCols=features, outputCol="features")
        learner = LogisticRegression(labelCol="reversed", regParam=1e-5, maxIter=100)
        model = learner.fit(vectors.transform(past).select("features", "reversed"))
        scored = model.transform(vectors.transform(present))
        chance = vector_to_array("probability")[1]
    else:
        scored, chance = present, F.lit((hits + 0.5) / (n + 1))
    parts = F.greatest(F.lit(1), F.least(F.lit(_PARTS - 1), F.round(chance * _PARTS))).cast("int")
    scored = scored.select(*HOURLY_KEY, parts.alias("parts"))
    # At most a million rows, however many cases there are.
    rows = scored.groupBy("parts").agg(F.count("*").alias("rows"))
    riskier = F.sum("rows").over(Window.orderBy(F.desc("parts")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = rows.select("parts", (F.coalesce(riskier, F.lit(0)) + 1).alias("risk_rank"))
    return scored.join(F.broadcast(ranks), "parts").select(*HOURLY_KEY, (F.col("parts") / _PARTS).alias("risk"), "risk_rank")
