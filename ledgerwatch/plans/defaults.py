"""Default parameters of the runnable jobs."""

from __future__ import annotations

from datetime import datetime

# Reporting cutoff the jobs use when no as_of is given: the close of the
# quarter the ledger export covers.  Production runs pass as_of explicitly.
REPORT_AS_OF = datetime(2026, 10, 1)

# Signals whose conjunction selects rows for the flagged-row views by default.
DEFAULT_SIGNALS = ("earn_points_flag",)
