"""Selecting the latest row per key, skew-safely.

"Latest row per place" is expressed as an aggregation, not a window: each
group keeps ``max_by(row, ordering)``.  Aggregations combine partially on the
map side, so a hot key (one place re-sent thousands of times in every pull)
is reduced inside each input partition before the shuffle and never lands
whole in one task.  Ties on the ordering columns are broken by the row
itself, which makes the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.functions.dates import utc_date
from nestflow.operators.nested import q


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep_null_keys: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns (then the greatest row).

    Output columns and their order are those of ``df``.
    """
    cols = df.columns
    if not keep_null_keys:
        cond = None
        for k in keys:
            c = F.col(q(k)).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    others = [c for c in cols if c not in keys]
    row = F.struct(*[F.col(q(c)) for c in others])
    ordering = F.struct(*[F.col(q(c)) for c in order], row)
    picked = df.groupBy(*[F.col(q(k)) for k in keys]).agg(F.max_by(row, ordering).alias("_row"))
    return picked.select(*[F.col(q(c)) if c in keys else F.col("_row").getField(c).alias(c) for c in cols])


def latest_filled(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``keys``: each other column's value from the latest row, by ``order``, that has one.

    NULL and blank text do not count as a value; an empty array does.  Rows tied on ``order``
    give the greatest of their values.  A column that is never filled is NULL.
    """
    def picked(field: T.StructField):
        value = F.col(q(field.name))
        filled = value.rlike(r"\S") if isinstance(field.dataType, T.StringType) else value.isNotNull()
        latest = F.max(F.when(filled, F.struct(*(F.col(q(c)).alias(f"order_{k}") for k, c in enumerate(order)), value.alias("value"))))
        return latest["value"].alias(field.name)

    keyed = df.na.drop(subset=[q(k) for k in keys])
    return keyed.groupBy(*(q(k) for k in keys)).agg(*(picked(f) for f in df.schema.fields if f.name not in keys)).select(*map(q, df.columns))


def latest_place_rows(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest record of every non-NULL place: greatest ``pulled_at``, then ``ingested_at``.

    ``columns`` limits the record to the columns a job needs (plus the id and
    both times).  The picked row is carried whole through the aggregation,
    where the scan cannot prune it, so naming the columns keeps unused nested
    columns such as the opening hours out of the scan and the shuffle.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["placeId", *columns, "pulled_at", "ingested_at"]))
        feed = feed.select(*keep)
    return latest_by_key(feed, ["placeId"], ["pulled_at", "ingested_at"])


def pull_rows(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A place's row for each pull (brand and UTC date of ``pulled_at``).

    Among the place's rows of one pull, the one with the latest ``ingested_at``
    (then the latest ``pulled_at``) wins.  Adds ``pull_date``.  ``columns`` limits the
    record to those a job needs, as in ``latest_place_rows``.
    """
    if columns is not None:
        feed = feed.select(*dict.fromkeys(["placeId", "brand", *columns, "pulled_at", "ingested_at"]))
    with_day = feed.withColumn("pull_date", utc_date("pulled_at"))
    return latest_by_key(with_day, ["placeId", "brand", "pull_date"], ["ingested_at", "pulled_at"])
