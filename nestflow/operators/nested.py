"""Flattening of nested records.

A struct column is replaced, in place, by one ``parent_child`` column per
field; an array column is exploded in place (``explode_outer``: one row per
element, one NULL row for a NULL or empty array).  Sibling arrays multiply:
a record yields the product over its exploded arrays of ``max(1, size)``
rows, so no record is lost and nothing is deduplicated.  Arrays whose current
(flattened) column name is listed in ``keep`` stay arrays.

All of it is a handful of ``Generate`` and ``Project`` nodes: no shuffle, no
Python, and the plan is built from the schema alone, without running a job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Quote a column name so dots and other characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def _check_unique(names: list[str]) -> None:
    seen, dup = set(), []
    for n in names:
        if n in seen:
            dup.append(n)
        seen.add(n)
    if dup:
        raise ValueError(f"flattened column names collide: {sorted(set(dup))}")


def nullify_empty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn empty arrays into NULL in the given columns (missing columns are skipped)."""
    present = set(df.columns)
    for c in columns:
        if c in present:
            df = df.withColumn(c, F.when(F.size(F.col(q(c))) > 0, F.col(q(c))))
    return df


def explode_arrays(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Explode each named array column in place with ``explode_outer``."""
    for c in columns:
        df = df.withColumn(c, F.explode_outer(F.col(q(c))))
    return df


def expand_structs(df: DataFrame, columns: Iterable[str] | None = None, sep: str = "_") -> DataFrame:
    """Replace struct columns, in place, by ``parent<sep>child`` columns (all structs by default)."""
    wanted = None if columns is None else set(columns)
    cols, names = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType) and (wanted is None or f.name in wanted):
            for child in f.dataType.fields:
                name = f"{f.name}{sep}{child.name}"
                cols.append(F.col(q(f.name)).getField(child.name).alias(name))
                names.append(name)
        else:
            cols.append(F.col(q(f.name)))
            names.append(f.name)
    _check_unique(names)
    return df.select(cols)


def _nested_columns(df: DataFrame, keep: set[str]) -> tuple[list[str], list[str]]:
    arrays = [f.name for f in df.schema.fields
              if isinstance(f.dataType, T.ArrayType) and f.name not in keep]
    structs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    return arrays, structs


def flatten_once(df: DataFrame, keep: Iterable[str] = ("sellingPartners",), sep: str = "_") -> DataFrame:
    """One pass: explode every non-kept array and expand every struct, each in place."""
    keep = set(keep)
    arrays, structs = _nested_columns(df, keep)
    df = explode_arrays(df, arrays)
    if structs:
        df = expand_structs(df, structs, sep=sep)
    return df


def flatten(df: DataFrame, keep: Iterable[str] = ("sellingPartners",), drop: Iterable[str] = (),
            sep: str = "_", max_depth: int | None = None) -> DataFrame:
    """Flatten until no struct or non-kept array remains (or ``max_depth`` passes ran).

    ``drop`` removes columns before exploding, which also removes their row fan-out.
    """
    keep = set(keep)
    drop = [c for c in drop if c in df.columns]
    if drop:
        df = df.drop(*drop)
    depth = 0
    while True:
        arrays, structs = _nested_columns(df, keep)
        if not arrays and not structs:
            return df
        if max_depth is not None and depth >= max_depth:
            return df
        df = flatten_once(df, keep=keep, sep=sep)
        depth += 1


def explode_with_position(df: DataFrame, column: str, pos_name: str = "pos",
                          value_name: str | None = None) -> DataFrame:
    """One row per element with its 0-based position; NULL/empty arrays give one NULL row."""
    value_name = value_name or column
    others = [F.col(q(c)) for c in df.columns if c != column]
    return df.select(*others, F.posexplode_outer(F.col(q(column))).alias(pos_name, value_name))
