"""Lenient typing of JSON values held as text.

Two ways, both built-in expressions:

* open-ended objects (CRM ``properties``): the text is parsed once into a
  VARIANT (``try_parse_json``: NULL for malformed text), then each wanted key
  is extracted with ``try_variant_get`` and guarded by its JSON kind;
* declared fields (engagement documents): one ``from_json`` pass into a struct
  of the declared names, each read as raw text (booleans as booleans) and
  converted afterwards, which is several times faster than per-field VARIANT
  extraction.

Either way one bad value never fails a row or spoils another field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text) -> Column:
    """JSON text to VARIANT; NULL for NULL or malformed text."""
    return F.try_parse_json(_c(text))


def field(variant, key: str) -> Column:
    """Sub-value of an object as VARIANT (NULL when absent)."""
    return F.try_variant_get(_c(variant), _path(key), "variant")


def kind(value) -> Column:
    """JSON kind of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, OBJECT..., ARRAY..., NULL."""
    return F.schema_of_variant(_c(value))


def present(value) -> Column:
    """True when the VARIANT holds a value that is not JSON null."""
    v = _c(value)
    return v.isNotNull() & ~F.is_variant_null(v)


def as_bigint(value) -> Column:
    """Lenient bigint: integers, fractions rounded half away from zero, numeric text.

    Goes through decimal(38,10) so integers above 2**53 stay exact; out-of-range
    values, non-numeric text, booleans, objects and arrays give NULL.
    """
    v = _c(value)
    k = kind(v)
    numeric_or_text = ~(k.startswith("OBJECT") | k.startswith("ARRAY") | (k == "BOOLEAN"))
    dec = F.try_variant_get(v, "$", "decimal(38,10)")
    return F.when(numeric_or_text, F.round(dec, 0).try_cast("bigint"))


def as_boolean(value) -> Column:
    """JSON booleans only; text such as 'true' gives NULL."""
    v = _c(value)
    return F.when(kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_string(value) -> Column:
    """Text as is; any other present value as its JSON text."""
    v = _c(value)
    return F.when(present(v), F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v)))


def as_json_text(value) -> Column:
    """JSON text of a present value (minified); JSON null gives NULL."""
    v = _c(value)
    return F.when(present(v), F.to_json(v))


def integer_elements(value) -> Column:
    """Distinct integer elements of a JSON array VARIANT, as array<bigint>.

    Non-integer elements are dropped; a missing or non-array value gives an empty array.
    """
    arr = F.try_variant_get(_c(value), "$", "array<variant>")
    ints = F.filter(F.coalesce(arr, F.array().cast("array<variant>")),
                    lambda e: kind(e) == "BIGINT")
    return F.array_distinct(F.transform(ints, lambda e: F.try_variant_get(e, "$", "bigint")))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def object_entries(text) -> Column:
    """Top-level entries of a JSON object text as ``map<string, variant>``; NULL if not an object."""
    return F.from_json(_c(text), "map<string,variant>")


def is_integer_kind(k) -> Column:
    """True for JSON integers: integer kinds, or decimals without a fraction part (very large integers)."""
    k = _c(k)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | k.rlike(r"^DECIMAL\(\d+,0\)$")


def is_number_kind(k) -> Column:
    k = _c(k)
    return is_integer_kind(k) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


# ---------------------------------------------------------------- declared fields in one pass

def _declared_type(kind_name: str) -> str:
    return {"boolean": "boolean", "json": "variant"}.get(kind_name, "string")


def declared_struct(text, fields) -> Column:
    """Parse JSON object text once into a struct of the declared ``(name, kind)`` fields.

    Every field is read as its raw text (``StringType`` keeps numbers, nested
    objects and arrays as their JSON text) except booleans, which accept JSON
    booleans only, and ``json`` fields, which keep any JSON value; a field that does not convert is NULL on its own, and
    malformed or non-object text gives NULL for every field.
    """
    schema = ", ".join(f"`{n}` {_declared_type(k)}" for n, k in fields)
    return F.from_json(_c(text), schema)


def text_to_bigint(text) -> Column:
    """Lenient bigint from a JSON value's text: integers, fractions rounded half away from
    zero, numeric text; exact beyond 2**53; anything else (booleans, objects, words) NULL."""
    return F.round(_c(text).try_cast("decimal(38,10)"), 0).try_cast("bigint")


def declared_value(struct_col, name: str, kind_name: str) -> Column:
    """One declared field of a ``declared_struct``, converted to its declared type."""
    v = _c(struct_col).getField(name)
    if kind_name == "bigint":
        return text_to_bigint(v)
    if kind_name == "json":
        return as_json_text(v)
    return v
