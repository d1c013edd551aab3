"""Intermediate tables, as the rest of the library makes them."""

from __future__ import annotations

from ledgerwatch.tables import growing, saved

__all__ = ["growing", "saved"]
