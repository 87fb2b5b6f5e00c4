"""Reusable DataFrame operators."""

from bonusgrid.operators.bands import close_bands
from bonusgrid.operators.dedup import keep_first, unique_place
from bonusgrid.operators.joins import asof_forward, checked_broadcast, join_null_safe, null_safe_on

__all__ = [
    "close_bands", "keep_first", "unique_place", "asof_forward", "checked_broadcast", "join_null_safe", "null_safe_on",
]
