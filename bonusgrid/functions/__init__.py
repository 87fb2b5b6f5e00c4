"""Column expressions: rounding, feed tags and dates, text codecs."""

from bonusgrid.functions.feeds import (
    business_date,
    calculation_commodity,
    feed_name,
    feed_type,
    normalize_export_date,
    prices_net,
    target_group,
)
from bonusgrid.functions.rounding import nan_to_null, round_down, round_up, row_max, row_min

__all__ = [
    "business_date", "calculation_commodity", "feed_name", "feed_type", "normalize_export_date",
    "prices_net", "target_group", "nan_to_null", "round_down", "round_up", "row_max", "row_min",
]
