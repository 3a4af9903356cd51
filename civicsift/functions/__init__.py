"""Column-level rules shared by every job: trimming, label canonicalisation,
whole-number, decimal and money reads, and the mixed-style date read."""

from civicsift.functions.dates import DATE_STYLES, date_style, month_gap, read_date
from civicsift.functions.numbers import (
    decimal_read,
    money_read,
    plain_money_read,
    whole_number,
    whole_number_no_commas,
)
from civicsift.functions.text import (
    CANONICAL_REGIONS,
    REGION_ALIASES,
    STATUS_LABELS,
    normalised_name,
    region_is_known,
    region_rule,
    status_rule,
    trim_spaces,
)

__all__ = [
    "CANONICAL_REGIONS",
    "DATE_STYLES",
    "REGION_ALIASES",
    "STATUS_LABELS",
    "date_style",
    "decimal_read",
    "money_read",
    "month_gap",
    "normalised_name",
    "plain_money_read",
    "read_date",
    "region_is_known",
    "region_rule",
    "status_rule",
    "trim_spaces",
    "whole_number",
    "whole_number_no_commas",
]
