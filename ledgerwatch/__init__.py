"""Unusual-activity detection for loyalty-points ledgers, on Spark.

The library rolls earn, redeem and expiry transactions up to hourly activity
per member, location, initiator and terminal, scores twelve behavioural
signals against each member's own history so far, and produces the flagged
report plus velocity checks, summaries, validation and monitoring views.
Every stage is a lazy DataFrame function made of Spark's built-in operators.
"""

from .config import SIGNALS, Config, Guard, Signal

__all__ = ["Config", "Guard", "Signal", "SIGNALS"]
