"""Date expressions: strict parsing, day keys, season labels, UTC calendar days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisions that play within one calendar year when no style is registered.
CALENDAR_DIVISIONS = ("SWE", "NOR", "USA", "IRL", "FIN", "JAP", "CHN", "BRA", "ARG")
CALENDAR = "CALENDAR"
AUG_MAY = "AUG_MAY"

ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The cut-off day as a date literal; None means the current day."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def parse_match_date(col: Column | str) -> Column:
    """yyyy-MM-dd text to a date; anything else, or an impossible day, is NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_key(col: Column | str) -> Column:
    """Integer day key yyyyMMdd."""
    c = _c(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def default_season_style(division: Column | str,
                         calendar_divisions: tuple[str, ...] = CALENDAR_DIVISIONS) -> Column:
    return F.when(_c(division).isin(*calendar_divisions), F.lit(CALENDAR)).otherwise(F.lit(AUG_MAY))


def season_label(match_date: Column | str, season_style: Column | str) -> Column:
    """'2019' for a CALENDAR division; otherwise a July-to-June span such as '2019-20'.

    July 2020 belongs to 2019-20: that season was extended into the summer.
    """
    d, style = _c(match_date), _c(season_style)
    year, month = F.year(d), F.month(d)
    start = (F.when((year == 2020) & (month == 7), F.lit(2019))
             .when(month >= 7, year)
             .otherwise(year - 1))
    span = F.format_string("%d-%02d", start, F.pmod(start + 1, F.lit(100)))
    return F.when(style == CALENDAR, year.cast("string")).otherwise(span)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / micros_per_day).cast("int"))


def sql_parse_match_date(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({expr} AS DATE) END)")


def sql_season_label(date_expr: str, style_expr: str) -> str:
    y, m = f"year({date_expr})", f"month({date_expr})"
    start = f"(CASE WHEN {y} = 2020 AND {m} = 7 THEN 2019 WHEN {m} >= 7 THEN {y} ELSE {y} - 1 END)"
    return (f"(CASE WHEN {style_expr} = 'CALENDAR' THEN CAST({y} AS VARCHAR) "
            f"ELSE CAST({start} AS VARCHAR) || '-' || lpad(CAST(({start} + 1) % 100 AS VARCHAR), 2, '0') END)")


def sql_default_style(division_expr: str) -> str:
    names = ", ".join(f"'{d}'" for d in CALENDAR_DIVISIONS)
    return f"(CASE WHEN {division_expr} IN ({names}) THEN 'CALENDAR' ELSE 'AUG_MAY' END)"
