"""Declared schemas of the place feeds.

Each brand's JSON records follow one nested schema.  ``clp``, ``okay`` and
``cogo`` use the full (default) schema; ``spar`` publishes no selling partners
or handover services; ``dats`` additionally publishes no opening hours.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five feed codes, in the order the feeds are usually listed.
BRANDS = ("clp", "okay", "spar", "dats", "cogo")

ENSIGN = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])
PLACE_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("longName", T.StringType()),
    T.StructField("placeTypeDescription", T.StringType()),
])
GEO = T.StructType([
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
])
ADDRESS = T.StructType([
    T.StructField("streetName", T.StringType()),
    T.StructField("houseNumber", T.StringType()),
    T.StructField("postalcode", T.StringType()),
    T.StructField("cityName", T.StringType()),
    T.StructField("countryName", T.StringType()),
    T.StructField("countryCode", T.StringType()),
])
OPENING_HOURS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("opens", T.DoubleType()),
    T.StructField("closes", T.DoubleType()),
    T.StructField("isToday", T.BooleanType()),
    T.StructField("isOpenForTheDay", T.BooleanType()),
])
CLOSURE = T.StructType([
    T.StructField("from", T.StringType()),
    T.StructField("till", T.StringType()),
])

_ALL_FIELDS = (
    T.StructField("placeId", T.IntegerType()),
    T.StructField("ensign", ENSIGN),
    T.StructField("commercialName", T.StringType()),
    T.StructField("branchId", T.StringType()),
    T.StructField("sourceStatus", T.StringType()),
    T.StructField("placeType", PLACE_TYPE),
    T.StructField("sellingPartners", T.ArrayType(T.StringType())),
    T.StructField("handoverServices", T.ArrayType(T.StringType())),
    T.StructField("geoCoordinates", GEO),
    T.StructField("address", ADDRESS),
    T.StructField("moreInfoUrl", T.StringType()),
    T.StructField("routeUrl", T.StringType()),
    T.StructField("isActive", T.BooleanType()),
    T.StructField("placeSearchOpeningHours", T.ArrayType(OPENING_HOURS)),
    T.StructField("temporaryClosures", T.ArrayType(CLOSURE)),
)

#: The full place record, used for clp, okay, cogo and for reading all feeds at once.
#: (``StructType.add`` changes a schema in place; call ``schema_for_brand()`` for a private copy.)
PLACE_SCHEMA = T.StructType(list(_ALL_FIELDS))

#: Record field names in schema order.
RECORD_FIELDS = tuple(f.name for f in _ALL_FIELDS)

# Fields each brand's feed does not publish.
_ABSENT = {
    "spar": ("sellingPartners", "handoverServices"),
    "dats": ("sellingPartners", "handoverServices", "placeSearchOpeningHours"),
}


def schema_for_brand(brand: str | None = None) -> T.StructType:
    """Return a new copy of the declared record schema of ``brand`` (the full one by default)."""
    absent = _ABSENT.get(brand or "", ())
    return T.StructType([T.StructField(f.name, f.dataType, f.nullable) for f in _ALL_FIELDS if f.name not in absent])


def check_brand(brand: str) -> str:
    """Return ``brand`` if it is one of the five feed codes, else raise ``ValueError``."""
    if brand not in BRANDS:
        raise ValueError(f"unknown brand {brand!r}; expected one of {', '.join(BRANDS)}")
    return brand


def leaf_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Field paths down to leaves: ``a.b`` for struct fields, ``a[].b`` inside arrays of structs."""
    out: list[str] = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            name = f"{prefix}.{f.name}" if prefix else f.name
            dt = f.dataType
            if isinstance(dt, T.StructType):
                out.append(name)
                out.extend(leaf_paths(dt, name))
            elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
                out.append(name)
                out.extend(leaf_paths(dt.elementType, name + "[]"))
            else:
                out.append(name)
    return out
