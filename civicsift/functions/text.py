"""Text rules: space trimming and canonical labels for regions and statuses.

Only the ASCII space U+0020 counts as padding.  Spark's ``trim``/``rtrim``
remove exactly that character, so tabs and the no-break space U+00A0 survive,
which is what the audits expect.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine English regions, spelled as the clean tables publish them.
CANONICAL_REGIONS = [
    "East Midlands",
    "East of England",
    "London",
    "North East",
    "North West",
    "South East",
    "South West",
    "West Midlands",
    "Yorkshire and The Humber",
]

# Extra lower-case spellings seen in council returns, with the region they mean.
REGION_ALIASES = {
    "eastern england": "East of England",
    "greater london": "London",
    "ne england": "North East",
    "nw england": "North West",
    "se england": "South East",
    "sw england": "South West",
    "w midlands": "West Midlands",
    "yorkshire & humber": "Yorkshire and The Humber",
}

# Project statuses: lower-case spelling and the canonical label.
STATUS_LABELS = {
    "planning": "Planning",
    "ongoing": "Ongoing",
    "completed": "Completed",
    "delayed": "Delayed",
}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _region_lookup() -> Column:
    table = {name.lower(): name for name in CANONICAL_REGIONS}
    table.update(REGION_ALIASES)
    return _literal_map(table)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces (not tabs or U+00A0)."""
    return F.trim(_as_col(c))


def region_rule(c: Column | str) -> Column:
    """Canonical region name: trimmed text, mapped through names and aliases
    ignoring case; unknown spellings pass through trimmed; NULL stays NULL."""
    t = F.trim(_as_col(c))
    return F.coalesce(F.try_element_at(_region_lookup(), F.lower(t)), t)


def region_is_known(c: Column | str) -> Column:
    """True when the region rule matched a canonical name or alias."""
    t = F.trim(_as_col(c))
    return F.coalesce(F.try_element_at(_region_lookup(), F.lower(t)).isNotNull(), F.lit(False))


def status_rule(c: Column | str) -> Column:
    """Canonical project status; other values pass through trimmed."""
    t = F.trim(_as_col(c))
    return F.coalesce(F.try_element_at(_literal_map(STATUS_LABELS), F.lower(t)), t)


def normalised_name(c: Column | str) -> Column:
    """Lower case, U+0020 padding removed, inner runs of spaces collapsed."""
    return F.regexp_replace(F.lower(F.trim(_as_col(c))), " {2,}", " ")
