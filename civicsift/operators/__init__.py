"""Reusable DataFrame operators (lazy ``DataFrame -> DataFrame`` functions)."""

from civicsift.operators.audits import audit_whitespace, find_violations
from civicsift.operators.columns import (
    canonicalize_labels,
    cast_columns,
    clean_numbers,
    conform_columns,
    normalize_dates,
    override_values,
    trim_columns,
)
from civicsift.operators.flags import flag_composition, flag_duration_gap, flag_range, flag_rules
from civicsift.operators.imputation import (
    derive_end_dates,
    impute_budget_identity,
    impute_weighted_score,
    reconcile_durations,
)
from civicsift.operators.joins import find_orphans, flag_foreign_key, impute_ratio_from_lookup
from civicsift.operators.keys import (
    dedupe_keep_best,
    exact_duplicate_summary,
    find_duplicate_keys,
    rank_duplicates,
)
from civicsift.operators.preview import preview

__all__ = [
    "audit_whitespace",
    "canonicalize_labels",
    "cast_columns",
    "clean_numbers",
    "conform_columns",
    "dedupe_keep_best",
    "derive_end_dates",
    "exact_duplicate_summary",
    "find_duplicate_keys",
    "find_orphans",
    "find_violations",
    "flag_composition",
    "flag_duration_gap",
    "flag_foreign_key",
    "flag_range",
    "flag_rules",
    "impute_budget_identity",
    "impute_ratio_from_lookup",
    "impute_weighted_score",
    "normalize_dates",
    "override_values",
    "preview",
    "rank_duplicates",
    "reconcile_durations",
    "trim_columns",
]
