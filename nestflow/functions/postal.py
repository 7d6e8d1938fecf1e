"""Postal code to province lookup.

A code is trimmed of white space; if it is then an optional ``+`` or ``-``
followed only by ASCII digits, its integer value is looked up in closed
ranges.  Everything else (NULL, empty, ``L-1234``, five-digit French codes,
``999``) is unmatched.  The country is ignored on purpose: the lookup answers
"which Belgian province would this code belong to".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Belgian postal-code ranges (both ends included) and the province each names,
# spelled as published in the curated tables.
PROVINCE_RANGES = (
    (1000, 1299, "Brussels"),
    (1300, 1499, "Waals-Brabant"),
    (1500, 1999, "Vlaams-Brabant"),
    (3000, 3499, "Vlaams-Brabant"),
    (2000, 2999, "Antwerpen"),
    (3500, 3999, "Limburg"),
    (4000, 4999, "Luik"),
    (5000, 5999, "Namen"),
    (6000, 6599, "Henegouwen"),
    (7000, 7999, "Henegouwen"),
    (6600, 6999, "Luxemburg"),
    (8000, 8999, "West-Vlaanderen"),
    (9000, 9999, "Oost-Vlaanderen"),
)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(text) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(text), r"^\s+|\s+$", "")


def postal_value(code) -> Column:
    """Integer value of a postal code, or NULL when the trimmed text is not ``[+-]digits``.

    Only values that can fall inside a range matter, so the value is computed
    from the digits without leading zeros and is NULL beyond four digits; that
    keeps arbitrarily long digit strings from overflowing.
    """
    t = trim_ws(code)
    digits = F.regexp_replace(t, r"^[+-]?0*", "")
    well_formed = t.rlike(r"^[+-]?[0-9]+$")
    negative = t.startswith("-") & (F.length(digits) > 0)
    return F.when(
        well_formed & ~negative & (F.length(digits) <= 4),
        F.when(F.length(digits) == 0, F.lit(0)).otherwise(digits.cast("int")),
    )


def label_for_value(value: Column, ranges=PROVINCE_RANGES) -> Column:
    """CASE expression mapping an integer to the label of the first range containing it."""
    expr = None
    for lo, hi, label in ranges:
        cond = value.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def province_of(code) -> Column:
    """Province of a postal code, NULL when unmatched."""
    return label_for_value(postal_value(code))
