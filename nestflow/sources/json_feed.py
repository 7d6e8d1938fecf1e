"""Reading JSON feeds: files on storage and raw landed lines.

Files are read with Spark's JSON source (declared schema, inferred schema,
restriction to file names containing a brand).  Raw lines are parsed one by
one with ``from_json``: a JSON object gives one record, a top-level array one
record per element, and any other non-blank text one record with every field
NULL; a wrongly typed value is NULL while the rest of the record survives.

Lines are classified strictly: the whole trimmed text must be one JSON value.
JSON parsers alone accept a valid prefix followed by junk, such as a second
object on the same line.  Numbers read into text fields lose closing zeros of
their fraction (``12.50`` becomes ``12.5``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestflow.runtime import cut_lineage
from nestflow.sources.schemas import schema_for_brand


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              name_contains: str | None = None, **options) -> DataFrame:
    """Read JSON files under ``path``.

    With ``schema`` the records are read under it (absent fields are NULL);
    without, Spark infers one, and keys that differ only in case give one column each, the
    later ones with a number after their name (``PlaceId_2``).  ``name_contains`` restricts the scan to files,
    or folders of part files, whose name contains that text, and raises when there is none.
    """
    # Folders are searched at every depth, and their names add no columns.
    reader = spark.read.option("recursiveFileLookup", "true").options(**options)
    chosen = path if name_contains is None else f"{path.rstrip('/')}/*{name_contains}*"
    try:
        return _read_inferred(spark, reader, chosen) if schema is None else reader.schema(schema).json(chosen)
    except AnalysisException as error:
        if name_contains is not None and error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"nothing under {path} has a name containing {name_contains!r}") from error
        raise


def _read_inferred(spark: SparkSession, reader, path: str) -> DataFrame:
    """Read under an inferred schema with case-sensitive names, so keys such as ``placeId`` and
    ``PlaceId`` are told apart, then rename what a case-insensitive session could not address."""
    previous = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = reader.json(path)
        schema = _case_unique(df.schema)
        if schema == df.schema:
            return df
        df = df.toDF(*schema.names)
        # Casts between structs go by position and so rename their fields.
        renamed = df.select(*(F.col("`" + f.name.replace("`", "``") + "`").cast(f.dataType).alias(f.name) for f in schema.fields))
        # Written here, since a case-insensitive session cannot run a scan with such keys.
        return cut_lineage(renamed, "json-records")
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)


def _case_unique(dt: T.DataType) -> T.DataType:
    """Number the fields whose names differ only in case, at every level; a name that starts in
    lower case stays as it is."""
    if isinstance(dt, T.StructType):
        taken = {f.name.lower() for f in dt.fields}
        seen: set[str] = set()
        names: dict[str, str] = {}
        for name in sorted(dt.names, key=lambda name: not name[:1].islower()):
            names[name] = name
            if name.lower() in seen:
                n = 2
                while f"{name}_{n}".lower() in taken:
                    n += 1
                names[name] = f"{name}_{n}"
                taken.add(names[name].lower())
            seen.add(name.lower())
        return T.StructType([T.StructField(names[f.name], _case_unique(f.dataType), f.nullable) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_case_unique(dt.elementType), dt.containsNull)
    return dt


# Line kinds
BLANK, EMPTY, OBJECT, ARRAY, OTHER = "blank", "empty", "object", "array", "other"

# JSON's own white space: space, tab, line feed and carriage return.
JSON_WS = " \t\n\r"

# Strict JSON: no single quotes, no NaN or Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trim_json_ws(text) -> Column:
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(JSON_WS))


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value: nothing follows it, and it is not empty."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)) == 1, F.lit(False))


# The opening quote of a JSON string that starts with a brace.
_QUOTED_BRACE = r'(?<!\\)"(?=\{|\\u007[bB])'


def element_texts(text: Column) -> Column:
    """The elements of a JSON array as texts, NULL for those that are not objects."""
    elements = F.from_json(text, "array<string>", STRICT_JSON)
    # Spark drops the quotes of string elements, so one can look like an object.  Where that
    # can happen, the kinds are read from a copy with a space before such a brace.
    marked = F.from_json(F.regexp_replace(text, _QUOTED_BRACE, '" '), "array<string>", STRICT_JSON)
    return (F.when(text.rlike(_QUOTED_BRACE), F.zip_with(elements, marked, lambda e, m: F.when(m.startswith("{"), e)))
            .otherwise(F.transform(elements, lambda e: F.when(e.startswith("{"), e))))


def line_kind(body) -> Column:
    """``blank``, ``empty`` (``[]``), ``object``, ``array`` (a non-empty array of objects) or ``other``.

    This is the one rule for what a feed line is; every job over raw lines follows it.  An
    object with a repeated key is an object; text after the value makes the line ``other``.
    """
    t = trim_json_ws(body)
    objects = F.forall(element_texts(t), lambda e: e.isNotNull())
    return (F.when(t.isNull() | (F.length(t) == 0), F.lit(BLANK))
            .when(t.rlike(r"^\[\s*\]$"), F.lit(EMPTY))
            .when(~is_json(t), F.lit(OTHER))
            .when(t.startswith("{"), F.lit(OBJECT))
            .when(t.startswith("[") & objects, F.lit(ARRAY))
            .otherwise(F.lit(OTHER)))


def brand_of_file(source_file) -> Column:
    """The file name's text before the first underscore."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.substring_index(c, "_", 1)


def records_of_lines(lines: DataFrame, schema: T.StructType | None = None, body: str = "body",
                     position: str = "_position") -> DataFrame:
    """Explode each line into its records under ``schema`` as a ``record`` struct column.

    Blank lines and ``[]`` give nothing, objects one record, arrays one per element.
    Anything else, also as an element, gives an all-NULL record.  Other columns of
    ``lines`` are kept, and ``position`` numbers the records of a line from 0.
    """
    schema = schema if schema is not None else schema_for_brand()
    staged = lines.select("*", trim_json_ws(body).alias("_t")).select("*", is_json(F.col("_t")).alias("_valid"))
    t = F.col("_t")
    texts = (F.when(t.isNull() | (F.length(t) == 0), F.array().cast("array<string>"))
             .when(F.col("_valid") & t.startswith("{"), F.array(t))
             .when(F.col("_valid") & t.startswith("["), element_texts(t))
             .otherwise(F.array(F.lit(None).cast("string"))))
    records = staged.select(*[F.col(c) for c in lines.columns], F.posexplode(texts).alias(position, "_text"))
    return records.withColumn("record", F.from_json("_text", schema, STRICT_JSON)).drop("_text")


def parse_lines(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Records of raw feed lines with their ``line_id``, ``brand``, ``source_file`` and ``landed_at``."""
    schema = schema if schema is not None else schema_for_brand()
    recs = records_of_lines(lines.select("line_id", "source_file", "landed_at", "body"), schema)
    return recs.select("line_id", *[F.col("record").getField(f.name).alias(f.name) for f in schema.fields],
                       brand_of_file("source_file").alias("brand"), "source_file", "landed_at")
