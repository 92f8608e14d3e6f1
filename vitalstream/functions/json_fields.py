"""Column expressions that read JSON message values field by field.

A message value is parsed once into a struct holding, as variants, only the
fields a job reads (unknown fields are skipped by the parser, so long extra
fields cost nothing).  The variant keeps each field's JSON kind (number,
string, boolean, null, array, object), so a quoted ``"75"`` is told apart
from ``75``, and ``NaN`` survives parsing.  The value is read as the only element of
an array, so text after the object makes it invalid.  Everything here is a built-in Spark expression, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space, trimmed before checking that a value is one object.
_JSON_SPACE = " \t\n\r"

# Field states reported by ``vitalstream.operators.messages.with_field_states``.
VALID, MISSING, NULL, NAN, FRACTIONAL, OTHER = "valid", "missing", "null", "nan", "fractional", "other"


def _trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(_JSON_SPACE))


def _ddl_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _elements(text: Column, element: str) -> Column:
    """The text read as the only content of a JSON array: null when it is not
    valid JSON, and several elements when it holds more than one value."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{element}>", {"allowSingleQuotes": "false"})


def _one_value(text: Column) -> Column:
    """Whether the text is exactly one JSON value of any kind."""
    items = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return (F.is_valid_utf8(text) & F.try_variant_get(items, "$[0]", "variant").isNotNull()
            & F.try_variant_get(items, "$[1]", "variant").isNull())


def _only_object(text: Column, elements: Column) -> Column:
    one = _trimmed(text).startswith("{") & F.is_valid_utf8(text) & (F.size(elements) == 1)
    return F.when(one, F.get(elements, 0))


def _fields_type(names) -> str:
    return "struct<" + ", ".join(f"{_ddl_name(n)}: variant" for n in names) + ">"


def parse_object(text: Column, names) -> Column:
    """Struct of the named top-level fields (as variants) of a JSON object
    text, or null when the text is not exactly one JSON object (null, empty,
    cut off, trailing text, broken UTF-8, or JSON of another kind).  Names are
    case-sensitive."""
    return _only_object(text, _elements(text, _fields_type(names)))


def with_parsed_object(df, text: Column, names, out: str = "doc"):
    """``df`` plus column ``out``: as ``parse_object``, with the text parsed
    once per row (the parse feeds the checks and the result)."""
    parsed = with_columns_once(df, [_elements(text, _fields_type(names)).alias("__parsed")])
    return parsed.withColumn(out, _only_object(text, F.col("__parsed"))).drop("__parsed")


def field_names(text: Column) -> Column:
    """Distinct top-level field names of a JSON object text (null when it is not one)."""
    return F.array_distinct(F.map_keys(F.from_json(text, "map<string,string>")))


def value_reason(value_bytes: Column, text: Column, parsed: Column) -> Column:
    """Why a message value is unusable, or null when it is a JSON object.

    ``null_value`` (no value), ``empty_value`` (zero bytes), ``not_json``
    (not valid JSON, e.g. cut off) or ``not_object`` (valid JSON of another kind).
    """
    return (
        F.when(value_bytes.isNull(), F.lit("null_value"))
        .when(F.length(value_bytes) == 0, F.lit("empty_value"))
        .when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(_one_value(text) & ~_trimmed(text).startswith("{"), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


def with_columns_once(df, new_cols: list[Column]):
    """``df`` plus ``new_cols``, each evaluated once per row.

    The optimizer pushes a filter on a computed column below the projection
    that computes it, substituting the expression, so an expensive parse would
    run once in the filter and again in the projection.  Columns produced by a
    generator (here one struct per row) are not substituted, so filters on them
    stay above it and reuse the computed values.
    """
    return df.select("*", F.inline(F.array(F.struct(*new_cols))))


def field(parsed: Column, name: str) -> Column:
    """The variant of one top-level field (case-sensitive); SQL null when absent."""
    return parsed.getField(name)
