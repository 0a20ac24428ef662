"""Parse free-text amounts with a decimal comma (1.234,50) or a decimal point (1,234.50).

Arithmetic is done on digit strings, so it is exact at any length. Casting to a decimal type
would overflow at 38 digits and double-round long fractions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    regexp_extract,
    replace,
)

from dealsync.functions.expressions import ColumnOrName

# Each step is a SQL lambda, so its input is evaluated once no matter how often it is referenced.
_STRIP_NON_NUMERIC = "text -> regexp_replace(text, '[^0-9,.-]+', '')"

_DROP_THOUSANDS_SEPARATORS = """figures -> CASE
    WHEN figures IN ('-', '.', ',') THEN ''
    WHEN NOT contains(figures, '.') AND NOT contains(figures, ',') THEN figures
    WHEN figures RLIKE '^-?[0-9]{1,3}(([.][0-9]{3})++|(,[0-9]{3})++)$'
        THEN replace(replace(figures, '.'), ',')
    WHEN contains(substring_index(figures, '.', -1), ',')
        THEN replace(replace(figures, '.'), ',', '.')
    ELSE replace(figures, ',') END"""

_NUMBER_PATTERN = "-?([0-9]++[.]?[0-9]*+|[.][0-9]++)"
_PARSE_NUMBER_PARTS = f"""number -> CASE WHEN number = '' OR number RLIKE '^{_NUMBER_PATTERN}$' THEN struct(
    number = '' AS is_empty,
    startswith(number, '-') AS is_negative,
    trim(LEADING '-0' FROM substring_index(number, '.', 1)) AS whole,
    contains(number, '.') AND number RLIKE '[.]([6-9]|50*+[1-9])|[13579][.]5' AS goes_up) END"""

# To round up, increment the last digit that isn't a nine and replace the trailing nines with zeros.
_CARRY_PREFIX = "trim(TRAILING '9' FROM n.whole)"
_FORMAT_ROUNDED = f"""n -> CASE
    WHEN n.is_empty THEN ''
    WHEN n.whole = '' AND NOT n.goes_up THEN '0'
    ELSE IF(n.is_negative, '-', '') || IF(NOT n.goes_up, n.whole,
        left({_CARRY_PREFIX}, length({_CARRY_PREFIX}) - 1)
        || string(int('0' || right({_CARRY_PREFIX}, 1)) + 1)
        || repeat('0', length(n.whole) - length({_CARRY_PREFIX}))) END"""

# Captures the integer part of a positive amount that has an unambiguous format and rounds down.
_CENTS_LOOKAHEAD = r"(?=(?:{}[0-4][0-9]?)?\z)"
_SIMPLE_AMOUNT_PATTERN = (
    rf"\A[^0-9,.-]*+([1-9](?:[0-9]*+{_CENTS_LOOKAHEAD.format('[.,]')}"
    rf"|[0-9]{{0,2}}+(?:[.][0-9]{{3}})++{_CENTS_LOOKAHEAD.format(',')}"
    rf"|[0-9]{{0,2}}+(?:,[0-9]{{3}})++{_CENTS_LOOKAHEAD.format('[.]')}))"
)


def whole_amount(text: ColumnOrName) -> Column:
    """Round a cleaned amount half to even and format it as a plain integer string.

    Currency symbols are ignored, and input with no numeric content yields an empty string.
    Malformed numbers, such as ``1,2,3``, are returned unchanged.
    """
    wrapped = array(text)
    for step in (
        _STRIP_NON_NUMERIC,
        _DROP_THOUSANDS_SEPARATORS,
        _PARSE_NUMBER_PARTS,
        _FORMAT_ROUNDED,
    ):
        wrapped = call_function("transform", wrapped, expr(step))
    return coalesce(get(wrapped, 0), text)


def is_plainly_same_amount(one: Column, other: Column) -> Column:
    """Fast-path check for equal ``whole_amount`` values; allows false negatives but no false positives."""

    def extract_integer_part(text: Column) -> Column:
        return replace(
            replace(regexp_extract(text, _SIMPLE_AMOUNT_PATTERN, 1), lit(".")), lit(",")
        )

    # Non-matching input yields "". Mapping it to "0" on one side stops two such values from
    # comparing equal, and is safe because the pattern never captures "0".
    return extract_integer_part(one) == greatest(extract_integer_part(other), lit("0"))
