"""DuckDB SQL expressions for cell-level cleaning and parsing, shared by the other SQL modules."""

from collections.abc import Callable, Iterable

from dealsync.schema import DATE_COLUMNS

_WHITESPACE_PATTERN = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def select_list(names: Iterable[str], build_expr: Callable[[str], str]) -> str:
    """Build a SELECT list that applies ``build_expr`` to each column and keeps its name."""
    return ", ".join(f"{build_expr(name)} AS {name}" for name in names)


def strip(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean(text: str) -> str:
    return f"regexp_replace({strip(text)}, '^(nan|nat|none|null)$', '', 'i')"


def legacy_clean(value: str) -> str:
    return f"regexp_replace({strip(f'{value}::VARCHAR')}, '^(nan|none|null)$', '', 'i')"


def normalize_whitespace(text: str) -> str:
    return f"regexp_replace({strip(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def parse_integer_amount(text: str) -> str:
    normalized_number = r"""CASE
        WHEN kept LIKE '%.%' AND kept LIKE '%,%' THEN
            CASE WHEN strpos(reverse(kept), ',') < strpos(reverse(kept), '.')
                THEN replace(replace(kept, '.', ''), ',', '.') ELSE replace(kept, ',', '') END
        WHEN regexp_full_match(kept, '-?\d{1,3}([.,]\d{3})+')
            THEN regexp_replace(kept, '[.,]', '', 'g')
        ELSE replace(kept, ',', '.') END"""
    integer_part = "('0' || ltrim(split_part(num, '.', 1), '-'))"
    fraction = "rtrim(split_part(num, '.', 2), '0')"
    should_round_up = f"({fraction} > '5' OR {fraction} = '5' AND right({integer_part}, 1)::INT % 2 = 1)"
    rounded_abs = f"({integer_part}::BIGNUM + {should_round_up}::INT::BIGNUM)::VARCHAR"
    amount = rf"""CASE
        WHEN kept IN ('', '-', '.', ',') THEN ''
        WHEN NOT regexp_full_match(num, '-?(\d+\.?\d*|\.\d+)') THEN {text}
        WHEN num LIKE '-%' AND {rounded_abs} <> '0' THEN '-' || {rounded_abs}
        ELSE {rounded_abs} END"""
    numeric_chars = f"regexp_replace({text}, '[^0-9,.-]', '', 'g')"
    return _let("kept", numeric_chars, _let("num", normalized_number, amount))


def parse_date(text: str, pattern: str, date_format: str) -> str:
    """Parse a date, yielding NULL unless the text matches ``pattern`` and the year is at least 1."""
    parsed_date = f"try_strptime({text}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


def parse_compact_date(text: str) -> str:
    return parse_date(text, r"\d{8}", "%Y%m%d")


def parse_day_first_date(text: str) -> str:
    return parse_date(text, r"\d\d/\d\d/\d{4}", "%d/%m/%Y")


def parse_iso_date(text: str) -> str:
    return parse_date(text, r"\d{4}-\d\d-\d\d", "%Y-%m-%d")


def displayed(name: str) -> str:
    """Format an already cleaned column for display in the sheet."""
    if name in DATE_COLUMNS:
        iso_date = f"({parse_compact_date(name)})::VARCHAR"
        return f"coalesce(array_to_string(list_reverse(string_split({iso_date}, '-')), '/'), {name})"
    return parse_integer_amount(name) if name == "precioventa" else name


def comparable(name: str) -> str:
    """Normalize an already cleaned column for comparison during a sync."""
    if name in DATE_COLUMNS:
        parsed_date = f"coalesce({parse_day_first_date(name)}, {parse_iso_date(name)})"
        return f"coalesce(replace({parsed_date}::VARCHAR, '-', ''), {name})"
    if name in ("codigounidad", "nrosucursal", "marcamodelo"):
        return rf"regexp_replace({name}, '^0*(\d+)$', '\1')"
    return parse_integer_amount(name) if name in ("precioventa", "anio") else name


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"
