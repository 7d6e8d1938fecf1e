"""Text normalisation for matching places and cleaning labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions.postal import trim_ws


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_ws(text) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(trim_ws(text), r"\s+", " ")


def clean_label(text) -> Column:
    """Trimmed, upper-cased label; NULL when empty."""
    t = F.upper(trim_ws(text))
    return F.when(F.length(t) > 0, t)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (Spark has no built-in Unicode normalisation)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def address_key(address) -> Column:
    """``street|house|postal`` key that case and spacing never split.

    street: Unicode NFC, trimmed, inner white space collapsed, lower-cased;
    house number: trimmed, inner white space removed, upper-cased;
    postal code: trimmed.  NULL when any part is NULL or empty.
    """
    a = _c(address)
    street = F.lower(collapse_ws(nfc(a.getField("streetName"))))
    house = F.upper(F.regexp_replace(a.getField("houseNumber"), r"\s+", ""))
    postal = trim_ws(a.getField("postalcode"))
    parts = [street, house, postal]
    ok = None
    for p in parts:
        cond = p.isNotNull() & (F.length(p) > 0)
        ok = cond if ok is None else ok & cond
    return F.when(ok, F.concat_ws("|", *parts))
