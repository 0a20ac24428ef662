"""Date string parsing and conversion to the business time zone.

Each regex encodes the calendar rules, so a single match both validates and reformats a value.
Invalid dates never raise, and results don't depend on the session's time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    regexp_replace,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from dealsync.functions.expressions import ColumnOrName, matches_fully

BUSINESS_TIMEZONE = "America/Argentina/Buenos_Aires"

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"


def _build_date_pattern(template: str, zero: str = "0") -> str:
    """Build a regex for valid Gregorian dates in ``template``; ``zero`` pads one-digit days and months."""
    calendar_rules = [
        (_YEAR_PATTERN, f"{zero}[1-9]|1[0-2]", f"{zero}[1-9]|1[0-9]|2[0-8]"),
        (_YEAR_PATTERN, f"{zero}[13-9]|1[0-2]", "29|30"),
        (_YEAR_PATTERN, f"{zero}[13578]|1[02]", "31"),
        (_LEAP_YEAR, f"{zero}2", "29"),
    ]
    alternatives = (
        template.format(y=f"(?:{y})", m=f"(?:{m})", d=f"(?:{d})")
        for y, m, d in calendar_rules
    )
    return f"(?:{'|'.join(alternatives)})"


_COMPACT_DATE_PATTERN = rf"\A(?={_build_date_pattern('{y}{m}{d}')}\z)(....)(..)(..)"
_DAY_FIRST_DATE_PATTERN = rf"(?={_build_date_pattern('{d}/{m}/{y}')}\z)(..)/(..)/(....)"
_ISO_DATE_PATTERN = rf"(?={_build_date_pattern('{y}-{m}-{d}')}\z)(....)-(..)-(..)"


def canonical_date(text: ColumnOrName) -> Column:
    """Reformat a valid dd/MM/yyyy or yyyy-MM-dd date as yyyyMMdd; other values are unchanged."""
    return regexp_replace(
        text,
        rf"\A(?=.{{10}})(?:{_DAY_FIRST_DATE_PATTERN}|{_ISO_DATE_PATTERN})",
        "$3$2$1$4$5$6",
    )


def display_date(text: ColumnOrName) -> Column:
    """Reformat a valid yyyyMMdd date as dd/MM/yyyy; other values are unchanged."""
    return regexp_replace(text, _COMPACT_DATE_PATTERN, "$3/$2/$1")


def is_compact_date(text: ColumnOrName) -> Column:
    """Check whether the text is a valid yyyyMMdd date."""
    return matches_fully(text, _build_date_pattern("{y}{m}{d}"))


def is_impossible_date(text: ColumnOrName) -> Column:
    """Check whether the text is eight digits but not a valid yyyyMMdd date."""
    return matches_fully(text, f"(?!{_build_date_pattern('{y}{m}{d}')})[0-9]{{8}}")


def is_user_format_date(text: ColumnOrName) -> Column:
    """Check whether the text is a valid date in a user-entered format: d/M/yyyy or yyyy-MM-dd."""
    return matches_fully(
        text, f"{_build_date_pattern('{d}/{m}/{y}', zero='0?')}|{_ISO_DATE_PATTERN}"
    )


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a dd/MM/yyyy string as a date, returning null if it is invalid."""
    iso_date = regexp_replace(text, rf"\A{_DAY_FIRST_DATE_PATTERN}", "$3-$2-$1")
    return when(matches_fully(text, _DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))


def to_business_time(
    timestamp: ColumnOrName, timezone: str = BUSINESS_TIMEZONE
) -> Column:
    """Convert a timestamp to wall-clock time in ``timezone``, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(timezone), utc)


def format_business_time(
    timestamp: ColumnOrName, timezone: str = BUSINESS_TIMEZONE
) -> Column:
    """Format ``to_business_time`` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(to_business_time(timestamp, timezone).cast("string"), ".", 1)
