"""Field paths and JSON kinds present in raw records.

A path names a key of a record or of a nested object, joined by ``.``, with
``[]`` after the name of an array whose elements are objects (such as
``placeSearchOpeningHours[].opens``).  Paths are found level by level: each
level turns the objects of the previous level into ``(key, value)`` rows
with a map cast of the VARIANT value; the loop ends when no object is left,
so it runs as many Spark passes as the records are deep.

Feeds repeat few structures many times.  ``line_shapes`` and ``record_shapes``
count texts that differ in their values alone, so that paths are searched
once per structure and weighted by its count ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.runtime import cut_lineage
from nestflow.sources.json_feed import ARRAY, OBJECT, line_kind, trim_json_ws

# How the schema of a VARIANT value begins, and the JSON kind it stands for.
_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BIGINT": "integer", r"DECIMAL\(\d+,0\)": "integer",
          "DECIMAL": "fraction", "DOUBLE": "fraction", "BOOLEAN": "boolean", "VOID": "null"}


def variant_kind(value) -> F.Column:
    """JSON kind of a variant: object, array, string, integer, fraction, boolean or null; NULL if missing."""
    schema = F.schema_of_variant(value)
    return F.coalesce(*(F.when(schema.rlike("^" + start), F.lit(kind)) for start, kind in _KINDS.items()))


def line_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``rid`` (line id and element position), the record's JSON text ``raw`` and ``keep``
    columns, for lines that are a JSON object or an array of objects."""
    kind = line_kind(F.col("body"))
    recs = lines.select("line_id", *keep, kind.alias("_k"), "body").where(F.col("_k").isin(OBJECT, ARRAY))
    raws = (F.when(F.col("_k") == OBJECT, F.array(trim_json_ws(F.col("body"))))
            .otherwise(F.from_json(F.col("body"), "array<string>")))
    exploded = recs.select("line_id", *keep, F.posexplode(raws).alias("pos", "raw"))
    return exploded.select(F.struct("line_id", "pos").alias("rid"), *keep, "raw")


# A complete JSON string without faults, and steps through a text that skip strings as a whole.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_KEYS_UP_TO = rf'\G((?:[^"]++|{_STRING}[ \t\r\n]*+:)*+)'
# Digits before or after a decimal point; longer runs may change a number's kind, and a leading zero is an error.
_DIGITS = r"(?:(?<=[0-9]\.)[0-9]{1,15}+|0|[1-9][0-9]{0,17}+)(?![0-9])"
# An element of an array, followed by equal ones: a flat object or an empty string.
_REPEATED = rf'(?<item>\{{(?:[^"{{}}\[\]]++|{_STRING})*+\}}|"")(?:,\k<item>)++(?=[,\]])'


def value_free(text: Column) -> Column:
    """JSON text with the same paths and kinds, but empty strings, ones for digits, ``true`` for ``false`` and
    equal neighbours in an object's arrays only once (those in a top-level array are records, which count).
    Text from the first fault on stays as it is, and so stays faulty."""
    text = F.regexp_replace(text, _KEYS_UP_TO + _STRING, '$1""')
    text = F.regexp_replace(text, rf'\G((?:[^"0-9]++|{_STRING})*+){_DIGITS}', r"$1\1")
    text = F.regexp_replace(text, rf'\G((?:[^"f]++|{_STRING})*+)false', "$1true")
    not_repeated = _REPEATED.replace("item", "other")
    once = F.regexp_replace(text, rf'\G((?:(?!{not_repeated})(?:[^"{{]++|{_STRING}|\{{))*+){_REPEATED}', "$1${item}")
    return F.when(text.startswith("{"), once).otherwise(text)


def line_shapes(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, value-free ``body`` and the number ``n`` of such lines.

    Lines are dealt out first: a file block is read by one task, but stripping values takes far longer than reading."""
    lines = lines.select(*keep, "body").hint("repartition")
    return cut_lineage(lines.groupBy(*keep, value_free(F.col("body")).alias("body")).agg(F.count(F.lit(1)).alias("n")), "line-shapes")


def record_shapes(shapes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``rid``, ``keep`` columns, value-free record text ``raw`` and the number ``n`` of such records."""
    records = line_records(shapes.withColumn("line_id", F.lit(0)), keep=(*keep, "n"))
    counted = records.groupBy(*keep, value_free(F.col("raw")).alias("raw")).agg(F.sum("n").alias("n"))
    return cut_lineage(counted.withColumn("rid", F.monotonically_increasing_id()), "record-shapes")


def _value_kind(value, raw_text) -> F.Column:
    """Kind of a variant value, telling fractions from integers by their JSON text
    (the VARIANT form stores 700.0 as an integral decimal)."""
    k = variant_kind(value)
    return F.when((k == "integer") & F.coalesce(raw_text.rlike(r"[.eE]"), F.lit(False)), F.lit("fraction")).otherwise(k)


def record_paths(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record and path occurrence: ``rid``, ``keep`` columns, ``path`` and ``kind``.

    ``kind`` is the JSON kind of the value (``null`` for an explicit null).
    Array element paths occur once per element that holds the key.  Each
    level carries the objects' JSON text, read both as VARIANT (for kinds)
    and as a map of value texts (for number syntax).
    """
    frontier = cut_lineage(records.select("rid", *keep, F.lit("").alias("prefix"), "raw"), "paths")
    levels = []
    while True:
        parsed = frontier.select(
            "rid", *keep, "prefix",
            F.try_variant_get(F.try_parse_json("raw"), "$", "map<string,variant>").alias("mv"),
            F.from_json("raw", "map<string,string>").alias("mr"))
        kv = parsed.select("rid", *keep, "prefix", "mr", F.explode("mv").alias("key", "value"))
        text = F.try_element_at(F.col("mr"), F.col("key"))
        path = F.when(F.col("prefix") == "", F.col("key")).otherwise(F.concat_ws(".", "prefix", "key"))
        kv = kv.select("rid", *keep, path.alias("path"), "value", text.alias("text"),
                       _value_kind(F.col("value"), text).alias("kind"))
        levels.append(kv.select("rid", *keep, "path", "kind"))
        nested_objects = kv.where(F.col("kind") == "object").select(
            "rid", *keep, F.col("path").alias("prefix"), F.col("text").alias("raw"))
        elems = (kv.where(F.col("kind") == "array")
                 .select("rid", *keep, "path", F.from_json("text", "array<string>").alias("texts"),
                         F.posexplode(F.try_variant_get("value", "$", "array<variant>")).alias("i", "v"))
                 .where(variant_kind(F.col("v")) == "object")
                 .select("rid", *keep, F.concat(F.col("path"), F.lit("[]")).alias("prefix"),
                         F.try_element_at(F.col("texts"), F.col("i") + 1).alias("raw")))
        # Each level is written, so the next one and the final union need not repeat the ones before.
        frontier = cut_lineage(nested_objects.unionByName(elems), "paths")
        if frontier.isEmpty():
            break
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def inferred_type(kinds_col) -> F.Column:
    """Type name from the set of non-null kinds seen at a path."""
    k = kinds_col
    only = F.size(k)
    return (F.when(only == 0, F.lit("string"))
            .when((only == 1) & F.array_contains(k, "integer"), F.lit("bigint"))
            .when((only <= 2) & F.array_contains(k, "fraction")
                  & F.forall(k, lambda x: x.isin("integer", "fraction")), F.lit("double"))
            .when((only == 1) & F.array_contains(k, "boolean"), F.lit("boolean"))
            .when((only == 1) & F.array_contains(k, "object"), F.lit("struct"))
            .when((only == 1) & F.array_contains(k, "array"), F.lit("array"))
            .otherwise(F.lit("string")))
