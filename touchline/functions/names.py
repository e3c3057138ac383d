"""Team-name expressions: Unicode trimming, known repairs, non-ASCII test."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character a name may be padded with: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Known bad spellings and their proper names, matched on the whole trimmed name.
# The second key is UTF-8 read as Latin-1 (U+00C3 U+0178, U+00C3 U+00BC) and the
# third holds U+00C2 U+2019 where an apostrophe belongs.
BUILTIN_REPAIRS = {
    "Preussen Munster": "Preußen Münster",
    "PreuÃŸen MÃ¼nster": "Preußen Münster",
    "KingÂ’s Lynn": "King's Lynn",
}

# Repairs for the provider feed: ASCII and mis-decoded (U+00C3 U+00B6) forms of
# Vörnstad SK, and U+00C2 U+2019 in place of the apostrophe of O'Kerrin Athletic.
FEED_REPAIRS = {
    "Voernstad SK": "Vörnstad SK",
    "VÃ¶rnstad SK": "Vörnstad SK",
    "OÂ’Kerrin Athletic": "O'Kerrin Athletic",
}

DEFAULT_REPAIRS = {**BUILTIN_REPAIRS, **FEED_REPAIRS}


def trim_name(col: Column | str) -> Column:
    """Strip every leading and trailing character of WHITESPACE; NULL stays NULL."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def repair_name(col: Column | str, repairs: Mapping[str, str] | None = None) -> Column:
    """Replace a name equal to a key of `repairs` by its value; others unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    table = DEFAULT_REPAIRS if repairs is None else repairs
    if not table:
        return c
    expr = None
    for bad, good in table.items():
        expr = F.when(c == bad, F.lit(good)) if expr is None else expr.when(c == bad, F.lit(good))
    return expr.otherwise(c)


def clean_name(col: Column | str, repairs: Mapping[str, str] | None = None) -> Column:
    """Trim, then repair."""
    return repair_name(trim_name(col), repairs)


def has_non_ascii(col: Column | str) -> Column:
    """True when the text holds a code point above 127."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("[^\\x00-\\x7F]")


def sql_trim(expr: str) -> str:
    """DuckDB text for trim_name, used by the SQL oracles."""
    cls = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
           r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
    return f"regexp_replace({expr}, '^[{cls}]+|[{cls}]+$', '', 'g')"


def sql_repair(expr: str, repairs: Mapping[str, str] | None = None) -> str:
    """DuckDB text for repair_name."""
    table = DEFAULT_REPAIRS if repairs is None else repairs
    if not table:
        return expr
    arms = " ".join(
        "WHEN {} THEN {}".format(_sql_str(bad), _sql_str(good)) for bad, good in table.items()
    )
    return f"(CASE {expr} {arms} ELSE {expr} END)"


def _sql_str(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
