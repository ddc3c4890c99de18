"""Column functions for raw JSON text held in string columns.

The members that are used are parsed into Spark's VARIANT type, which keeps every JSON type
(so a quoted "96.1" is told apart from the number 96.1) and lets fields be
read by path without a fixed schema. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON as its standard has it: double quotes only, and no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variant type names that count as JSON numbers.
NUMERIC_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|INTEGER|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_json_object(text: Column, members: str) -> Column:
    """Top-level ``members`` of the text (a DDL list of fields) when it is exactly one complete JSON object, else NULL.

    The text is read twice, as a member followed by another and as the only
    item of a list: together they reject text before or after the object,
    however it is made up. Only the named members are kept, so a body may be
    larger than a VARIANT.
    """
    inside = F.from_json(F.concat(F.lit('{"d":'), text, F.lit(',"end":true}')), f"d struct<{members}>, end boolean", STRICT)
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<end boolean>>", STRICT)
    return F.when(text.rlike(r"\A\s*\{") & inside["end"] & inside["d"].isNotNull() & (F.size(alone) == 1), inside["d"])


def member(v: Column, path: str) -> Column:
    """The value at a JSON path as a VARIANT: SQL NULL when absent, a variant null for JSON null."""
    return F.call_function("variant_get", v, F.lit(path), F.lit("variant"))


def json_type(v: Column) -> Column:
    """The JSON type name of a VARIANT value ('OBJECT<...>', 'STRING', 'BIGINT', 'VOID', ...)."""
    return F.call_function("schema_of_variant", v)


def is_json_null(v: Column) -> Column:
    return F.call_function("is_variant_null", v)


def present(v: Column) -> Column:
    """True when a member exists and is not JSON null."""
    return v.isNotNull() & ~is_json_null(v)


def is_number(v: Column) -> Column:
    """True for a JSON number (not a numeric string, boolean or null)."""
    return v.isNotNull() & json_type(v).rlike(NUMERIC_VARIANT_TYPES)


def as_type(v: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; NULL when absent, JSON null or not castable."""
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_name))
