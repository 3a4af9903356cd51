"""DuckDB SQL fragments of the column rules, used to state independently what
the cleaning jobs return.  Each function returns an SQL expression text."""

from __future__ import annotations

from civicsift.functions.text import CANONICAL_REGIONS, REGION_ALIASES, STATUS_LABELS

MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def q(col: str) -> str:
    return f'"{col}"'


def trim(c: str) -> str:
    return f"trim({c}, ' ')"


def whole(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST({trim(c)} AS INTEGER) END)"


def whole_commas(c: str) -> str:
    return whole(f"replace({c}, ',', '')")


def dec(c: str, p: int, s: int) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST({c} AS DECIMAL({p},{s})) END)"


def plain_money(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^ *[+-]?[0-9]+([.][0-9]+)? *$') "
            f"THEN TRY_CAST({trim(c)} AS DECIMAL(18,2)) END)")


def money(c: str) -> str:
    return plain_money(f"replace(replace({c}, '£', ''), ',', '')")


def _iso(y: str, m: str, d: str) -> str:
    return f"TRY_CAST(({y}) || '-' || ({m}) || '-' || ({d}) AS DATE)"


def date_styles(c: str) -> list[str]:
    t = trim(c)

    def sp(s: str, sep: str, i: int) -> str:
        return f"split_part({s}, '{sep}', {i})"

    return [
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN "
        f"{_iso(sp(t, '-', 1), sp(t, '-', 2), sp(t, '-', 3))} END",
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN "
        f"{_iso(sp(t, '/', 3), sp(t, '/', 2), sp(t, '/', 1))} END",
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN "
        f"{_iso(sp(t, '/', 3), sp(t, '/', 1), sp(t, '/', 2))} END",
        f"CASE WHEN regexp_matches({t}, '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}$') THEN "
        f"{_iso(f'right({t}, 4)', f'list_position({MONTHS}, lower(left({t}, 3)))', sp(sp(t, ' ', 2), ',', 1))} END",
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}$') THEN "
        f"{_iso(sp(t, ' ', 3), f'list_position({MONTHS}, lower({sp(t, chr(32), 2)}))', sp(t, ' ', 1))} END",
    ]


def date(c: str) -> str:
    return "COALESCE(" + ", ".join(date_styles(c)) + ")"


def date_style(c: str) -> str:
    branches = " ".join(f"WHEN ({s}) IS NOT NULL THEN {i + 1}" for i, s in enumerate(date_styles(c)))
    return f"(CASE WHEN {c} IS NULL THEN NULL {branches} ELSE 0 END)"


def _label_case(c: str, table: dict[str, str]) -> str:
    t = trim(c)
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in table.items())
    return f"(CASE lower({t}) {whens} ELSE {t} END)"


def _region_table() -> dict[str, str]:
    table = {n.lower(): n for n in CANONICAL_REGIONS}
    table.update(REGION_ALIASES)
    return table


def region(c: str) -> str:
    return _label_case(c, _region_table())


def region_known(c: str) -> str:
    keys = ", ".join(f"'{k}'" for k in _region_table())
    return f"COALESCE(lower({trim(c)}) IN ({keys}), false)"


def status(c: str) -> str:
    return _label_case(c, STATUS_LABELS)


def half_up_div(n: str, d: str) -> str:
    """Integer n / d rounded half away from zero (exact, HUGEINT); NULL if d is 0."""
    return (f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // NULLIF(2 * abs({d}), 0)))")
