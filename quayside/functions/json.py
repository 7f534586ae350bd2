"""JSON helpers over text columns.

A JSON text column is parsed once into a VARIANT (``try_parse_json``, NULL for text
that is not valid JSON, such as a truncated document) and every path is read from that
value. Keys match case-sensitively. ``json_scalar`` follows the SQL ``JSON_VALUE``
rule: only a string or a number is a value; an object, array, boolean, JSON null or a
missing key gives NULL.

A VARIANT has a size limit, so whole landed files are read with ``document`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def parse(col: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is NULL or not valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def document(col: Column | str, schema: str) -> Column:
    """One JSON object of any size as a struct of ``schema``; NULL if the text isn't exactly one object.

    The text is parsed as the only element of an array: Spark's parser stops at the end of a
    first object, and the array makes anything behind it an error or a second element. A field
    of type string holds the JSON text of whatever stands there.
    """
    text = F.col(col) if isinstance(col, str) else col
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(StructType.fromDDL(schema)))
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def _is_scalar_type(type_name: Column) -> Column:
    return (type_name == F.lit("STRING")) | type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def variant_scalar(v: Column, path: str) -> Column:
    """The string or number at ``path`` of a parsed VARIANT, as text; NULL otherwise."""
    at = F.try_variant_get(v, path, "variant")
    return F.when(_is_scalar_type(F.schema_of_variant(at)), F.try_variant_get(v, path, "string"))


def json_scalar(col: Column | str, path: str) -> Column:
    """``JSON_VALUE(col, path)``: the scalar at ``path`` of JSON text, else NULL."""
    return variant_scalar(parse(col), path)


def variant_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(v, path, "array<variant>")
