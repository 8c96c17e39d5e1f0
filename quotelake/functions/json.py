"""JSON expressions over response bodies and bronze files, built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; invalid or truncated text gives NULL
instead of failing the task. Top-level objects become ``map<string, variant>`` so keys
are taken exactly (case, white space and dots kept) and values keep their JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON numbers as reported by schema_of_variant.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


#: Follows the text inside an array while parsing; the parser itself ignores what comes after a complete value.
_END = "end of text"


def parse(text: Column) -> Column:
    """Text to a VARIANT, NULL when the text as a whole is not one valid JSON value.

    Text after the value, and objects that repeat a key, are not valid.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))

    def only(v: Column) -> Column:
        complete = (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(complete, F.try_variant_get(v, "$[0]", "variant"))

    return F.get(F.transform(F.array(whole), only), F.lit(0))  # binds the parsed value, which is used three times


def once(df, name: str, value: Column):
    """Adds column ``name`` such that later filters on it don't compute ``value`` again."""
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def as_object(v: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; NULL for any other JSON value."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """A VARIANT array as ``array<variant>``; NULL for any other JSON value."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_kind(v: Column) -> Column:
    """'object', 'array', 'null' or 'other' for a VARIANT value (NULL stays NULL)."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(F.is_variant_null(v), F.lit("null"))
        .otherwise(F.lit("other"))
    )


def is_number(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return schema.isin(*_NUMBER_TYPES) | schema.startswith("DECIMAL")


def number_field(obj: Column, field: str, dtype: str = "double") -> Column:
    """Field ``field`` of a VARIANT object as ``dtype``; NULL when missing, null or not a number."""
    value = F.try_variant_get(obj, f"$['{field}']", "variant")
    return F.when(is_number(value), F.try_variant_get(value, "$", dtype))


def string_field(obj: Column, field: str) -> Column:
    """Field ``field`` of a VARIANT object as text; NULL when missing or JSON null.

    Non-string scalars are rendered as their JSON text.
    """
    value = F.try_variant_get(obj, f"$['{field}']", "variant")
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.try_variant_get(value, "$", "string"))
