"""Reference implementation of cell-level cleaning, parsing and formatting."""

import re
import unicodedata
from datetime import date
from fractions import Fraction

from dealsync.schema import DATE_COLUMNS

COMPACT_DATE_PATTERN = r"(?P<y>[0-9]{4})(?P<m>[0-9]{2})(?P<d>[0-9]{2})"
DAY_FIRST_DATE_PATTERN = r"(?P<d>[0-9]{2})/(?P<m>[0-9]{2})/(?P<y>[0-9]{4})"
LOOSE_DATE_PATTERN = r"(?P<d>[0-9]{1,2})/(?P<m>[0-9]{1,2})/(?P<y>[0-9]{4})"
ISO_DATE_PATTERN = r"(?P<y>[0-9]{4})-(?P<m>[0-9]{2})-(?P<d>[0-9]{2})"


def clean(cell):
    return re.sub(r"(?ai)\A(nan|nat|none|null)\Z", "", (cell or "").strip())


def legacy_clean(cell):
    return re.sub(r"(?ai)\A(nan|none|null)\Z", "", (cell or "").strip())


def extract_digits(cell):
    return "".join(re.findall("[0-9]", cell or ""))


def strip_accents(text):
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


def normalize_amount(text):
    numeric = "".join(re.findall("[0-9,.-]", text))
    if len(numeric) <= 1 and not numeric.isdigit():
        return ""
    separators = re.findall("[.,]", numeric)
    is_grouped_int = len(set(separators)) == 1 and re.fullmatch(
        "-?[0-9]{1,3}([.,][0-9]{3})+", numeric
    )
    decimal_sep = separators[-1] if separators and not is_grouped_int else None
    try:
        return str(
            round(
                Fraction(re.sub("[.,]", lambda m: "." * (m[0] == decimal_sep), numeric))
            )
        )
    except ValueError:
        return text


def parse_date(text, *patterns):
    for match in filter(None, (re.fullmatch(pattern, text) for pattern in patterns)):
        try:
            return date(*map(int, match.group("y", "m", "d")))
        except ValueError:
            break
    return None


def format_for_display(name, cell):
    text = clean(cell)
    if name in DATE_COLUMNS and parse_date(text, COMPACT_DATE_PATTERN):
        return f"{text[6:]}/{text[4:6]}/{text[:4]}"
    return normalize_amount(text) if name == "precioventa" else text


def normalize_for_comparison(name, cell):
    text = clean(cell)
    if name in DATE_COLUMNS and (
        parsed := parse_date(text, DAY_FIRST_DATE_PATTERN, ISO_DATE_PATTERN)
    ):
        return parsed.isoformat().replace("-", "")
    if (
        name in ("codigounidad", "nrosucursal", "marcamodelo")
        and text
        and extract_digits(text) == text
    ):
        return text.lstrip("0") or "0"
    return normalize_amount(text) if name in ("precioventa", "anio") else text
