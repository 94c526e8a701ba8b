"""Typed access to fields of JSON text held in a string column.

Messages arrive as JSON text whose fields may be missing, null or of the
wrong JSON type. The body is parsed once into a VARIANT; each field's JSON
kind and raw value are projected once (see :func:`with_fields`), and the
typed readers below combine them, so rules such as "a number or numeric
text" stay JVM-side column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds reported by json_kind.
MISSING, NULL, STRING, BOOLEAN, INTEGER, NUMBER, OBJECT, ARRAY = (
    "missing", "null", "string", "boolean", "integer", "number", "object", "array",
)


def parse_body(body: Column) -> Column:
    """Parse JSON text to a VARIANT; text that is not JSON gives NULL."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (false for NULL input)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else f"$['{name}']"


def field(v: Column, name: str) -> Column:
    """The raw variant of a top-level field; NULL when the key is absent."""
    return F.try_variant_get(v, _path(name), "variant")


def json_kind(raw: Column) -> Column:
    """JSON kind of a variant value: missing, null, string, boolean, integer, number, object or array.

    A number written with a zero fraction such as ``2.0`` parses as an
    integer here; :func:`raw_is_integer_text` tells them apart where needed.
    """
    s = F.schema_of_variant(raw)
    return (
        F.when(s.isNull(), F.lit(MISSING))
        .when(s == "VOID", F.lit(NULL))
        .when(s == "STRING", F.lit(STRING))
        .when(s == "BOOLEAN", F.lit(BOOLEAN))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(INTEGER))
        .when(s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(INTEGER))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit(NUMBER))
        .when(s.startswith("OBJECT"), F.lit(OBJECT))
        .otherwise(F.lit(ARRAY))
    )


def with_fields(df: DataFrame, body: str, names: Iterable[str], prefix: str = "_j") -> DataFrame:
    """Parse ``body`` once and add ``{prefix}_obj`` plus ``{prefix}_{name}`` / ``{prefix}k_{name}``.

    ``{prefix}_{name}`` holds the field's raw variant and ``{prefix}k_{name}``
    its JSON kind. The parse happens in its own projection so it is not
    repeated per field.
    """
    names = list(names)
    parsed = df.withColumn(f"{prefix}_v", parse_body(F.col(body)))
    v = F.col(f"{prefix}_v")
    raw = parsed.select("*", is_object(v).alias(f"{prefix}_obj"),
                        *[field(v, n).alias(f"{prefix}_{n}") for n in names])
    return raw.select(
        *[c for c in raw.columns if c != f"{prefix}_v"],
        *[json_kind(F.col(f"{prefix}_{n}")).alias(f"{prefix}k_{n}") for n in names],
    )


def top_level(body: Column) -> Column:
    """The inside of a JSON object with text values left out and a zero for every nested object or array."""
    plain = F.regexp_replace(body, r"(?s)\\.", "")
    plain = F.regexp_replace(plain, r'("[^"]*"\s*:)|"[^"]*"', "$1")
    inside = F.regexp_replace(plain, r"(?s)^\s*\{|\}\s*$", "")
    depth = F.length(inside) - F.length(F.translate(inside, "{[", ""))
    # Each pass replaces the innermost objects and arrays.
    return F.aggregate(F.sequence(F.lit(0), depth), inside, lambda text, _: F.regexp_replace(text, r"[{\[][^{}\[\]]*[}\]]", "0"))


def number_as_written(body: Column, name: str) -> Column:
    """Text of a numeric top-level field as it stands in the JSON text (``12.0`` stays ``12.0``).

    A VARIANT keeps a number's value but not its spelling. If the key is
    repeated the last one counts, as when parsing.
    """
    return F.regexp_extract(top_level(body), rf'(?s).*"{name}"\s*:\s*(-?\d[\d.eE+-]*)', 1)


def text_of(raw: Column, kind: Column, written: Column | None = None) -> Column:
    """Value as text: strings unchanged, booleans as ``True`` / ``False``, numbers as ``written`` or in short form."""
    number = F.try_variant_get(raw, "$", "string")
    if written is not None:
        number = F.coalesce(F.nullif(written, F.lit("")), number)
    return (
        F.when(kind == STRING, F.try_variant_get(raw, "$", "string"))
        .when(kind.isin(INTEGER, NUMBER), number)
        .when(kind == BOOLEAN, F.when(F.try_variant_get(raw, "$", "boolean"), "True").otherwise("False"))
    )


def string_of(raw: Column, kind: Column) -> Column:
    """Value when it is a JSON string, else NULL."""
    return F.when(kind == STRING, F.try_variant_get(raw, "$", "string"))


def whole_number_of(raw: Column, kind: Column, allow_boolean: bool = False) -> Column:
    """Integer of a JSON integer, a number truncated toward zero, or integer text.

    Booleans count as 1 / 0 only when ``allow_boolean`` is set; anything else
    gives NULL.
    """
    number = F.try_variant_get(raw, "$", "double")
    text = F.trim(F.try_variant_get(raw, "$", "string"))
    out = (
        F.when(kind == INTEGER, F.try_variant_get(raw, "$", "bigint"))
        .when(kind == NUMBER, F.when(F.abs(number) < 9.2e18, number.cast("bigint")))
        .when((kind == STRING) & text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint"))
    )
    if allow_boolean:
        out = out.when(kind == BOOLEAN, F.try_variant_get(raw, "$", "boolean").cast("bigint"))
    return out


def real_number_of(raw: Column, kind: Column, allow_boolean: bool = False) -> Column:
    """Double of a JSON number or numeric text; anything else gives NULL.

    Booleans count as 1 / 0 only when ``allow_boolean`` is set.
    """
    text = F.trim(F.try_variant_get(raw, "$", "string"))
    out = (
        F.when(kind.isin(INTEGER, NUMBER), F.try_variant_get(raw, "$", "double"))
        .when((kind == STRING) & text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    )
    if allow_boolean:
        out = out.when(kind == BOOLEAN, F.try_variant_get(raw, "$", "boolean").cast("double"))
    return out


def raw_is_integer_text(raw_text: Column) -> Column:
    """True when a JSON number's text (as from ``json_tuple``) has no fraction or exponent."""
    return raw_text.rlike(r"^-?\d+$")
