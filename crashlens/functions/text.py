"""Text tests and number parsing for crash-record columns.

Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation. All text tests are exact: case-sensitive, with
no trimming and no Unicode folding, because placeholders such as ``NA`` and
``Unknown`` are ordinary strings in the raw extracts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Damage ratings that count as "above 4" on the VEH_DMAG_SCL scales.
DAMAGE_LEVELS_ABOVE_FOUR = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# DAMAGED_PROPERTY labels that record that no property was damaged.
NO_DAMAGE_PROPERTY_LABELS = ("NONE", "NONE1", "NO DAMAGES TO THE CITY POLE 214385")

# FIN_RESP_TYPE_ID values that show the unit carried liability insurance.
INSURED_RESPONSES = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")

# DRVR_LIC_TYPE_ID values of a licensed driver.
LICENSED_DRIVER_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# A decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. Outer spaces are trimmed before the test.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(columns: Iterable[Column | str], text: str) -> Column:
    """True when any column contains ``text`` (case-sensitive).

    One matching column is enough even when the others are NULL; the result
    is NULL only when no column matches and at least one is NULL, which a
    filter treats as false.
    """
    tests = [_col(c).contains(text) for c in columns]
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def is_number(c: Column | str) -> Column:
    """True when the text parses as a decimal number after trimming spaces.

    ``'98'``, ``' 1'``, ``'0 '`` and ``'1.0'`` are numbers; ``'NA'``, ``'TX'``
    and the empty string are not. NULL gives NULL.
    """
    return F.trim(_col(c)).rlike(_DECIMAL_PATTERN)


def to_number(c: Column | str) -> Column:
    """The numeric value of a count held as text, or NULL when it is missing.

    A value is missing when it is NULL, empty, a placeholder such as ``NA``,
    or anything else that is not a decimal number. Values are decimals, so a
    sum does not depend on the order or partition in which rows are added.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(_DECIMAL_PATTERN), trimmed.try_cast("decimal(28,10)"))


def casualties(injuries: Column | str = "TOT_INJRY_CNT", deaths: Column | str = "DEATH_CNT") -> Column:
    """Injuries plus deaths as a decimal; NULL when either count is missing."""
    return add_text(injuries, deaths)


def is_unknown_marker(c: Column | str) -> Column:
    """True when the value, trimmed and upper-cased, is ``UNKNOWN``."""
    return F.upper(F.trim(_col(c))) == F.lit("UNKNOWN")


def has_outer_space(c: Column | str) -> Column:
    """True when the value starts or ends with a space."""
    value = _col(c)
    return value.startswith(" ") | value.endswith(" ")


def equals_all(values: dict[str, object]) -> Column:
    """True when every named column equals its value (exact text)."""
    tests = [F.col(name) == F.lit(value) for name, value in values.items()]
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def present_and_not(c: Column | str, *placeholders: str) -> Column:
    """True when the value is set and is none of the placeholders; NULL drops out."""
    value = _col(c)
    return value.isNotNull() & ~value.isin(*placeholders)


def all_in(columns: Iterable[Column | str], values: Iterable[str]) -> Column:
    """True when every column holds one of the listed values."""
    listed = list(values)
    tests = [_col(c).isin(*listed) for c in columns]
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def non_numeric(c: Column | str) -> Column:
    """True when the value is not a decimal number, NULL included (``TX``, ``NA``, NULL)."""
    value = _col(c)
    return value.isNull() | ~is_number(value)


def add_text(a: Column | str, b: Column | str) -> Column:
    """Two counts held as text added as decimals; NULL when either is missing."""
    return to_number(a) + to_number(b)


def to_integer(c: Column | str) -> Column:
    """A number truncated toward zero to a long (NULL stays NULL)."""
    return _col(c).cast("long")
