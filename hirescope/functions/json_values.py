"""SQL expression builders over ``VariantType`` values parsed from embedded page JSON.

Page JSON changes shape (a place is a list or an object; an address is text
or an object), so fields are read as variants and inspected by type. The
builders return Spark SQL text: a whole validation chain then reaches the
JVM as one expression string per column instead of thousands of small calls.

"Truthy" follows the usual JSON-in-Python meaning used by fallback chains:
NULL, JSON null, "", 0, false, {} and [] are all falsy, so ``a or b`` moves on
to ``b`` for any of them.
"""

from __future__ import annotations

NUMERIC_TYPE = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def field(v: str, key: str) -> str:
    """The variant at ``v.key``; SQL NULL when the key is missing or ``v`` is no object."""
    return f"try_variant_get({v}, '$.{key}', 'variant')"


def type_of(v: str) -> str:
    """Variant type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(..), BOOLEAN, VOID."""
    return f"schema_of_variant({v})"


def is_object(v: str) -> str:
    return f"coalesce(startswith({type_of(v)}, 'OBJECT'), false)"


def is_array(v: str) -> str:
    return f"coalesce(startswith({type_of(v)}, 'ARRAY'), false)"


def is_string(v: str) -> str:
    return f"coalesce({type_of(v)} = 'STRING', false)"


def is_number(v: str) -> str:
    return f"coalesce({type_of(v)} RLIKE '{NUMERIC_TYPE}', false)"


def is_boolean(v: str) -> str:
    return f"coalesce({type_of(v)} = 'BOOLEAN', false)"


def is_json_null(v: str) -> str:
    return f"coalesce({type_of(v)} = 'VOID', false)"


def is_present(v: str) -> str:
    """Key present with any value, JSON null included."""
    return f"({v} IS NOT NULL)"


def is_null_or_missing(v: str) -> str:
    return f"({v} IS NULL OR {is_json_null(v)})"


def as_string(v: str) -> str:
    return f"try_variant_get({v}, '$', 'string')"


def as_double(v: str) -> str:
    return f"try_variant_get({v}, '$', 'double')"


def as_boolean(v: str) -> str:
    return f"try_variant_get({v}, '$', 'boolean')"


def as_array(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def object_size(v: str) -> str:
    return f"size(try_variant_get({v}, '$', 'map<string,variant>'))"


def truthy(v: str) -> str:
    """Whether a variant is truthy: not missing, null, "", 0, false, {} or []."""
    t = type_of(v)
    return (
        f"coalesce(CASE WHEN {v} IS NULL OR {t} = 'VOID' THEN false"
        f" WHEN {t} = 'STRING' THEN {as_string(v)} <> ''"
        f" WHEN {t} = 'BOOLEAN' THEN {as_boolean(v)}"
        f" WHEN {t} RLIKE '{NUMERIC_TYPE}' THEN {as_double(v)} <> 0"
        f" WHEN startswith({t}, 'OBJECT') THEN {object_size(v)} > 0"
        f" WHEN startswith({t}, 'ARRAY') THEN size({as_array(v)}) > 0"
        " ELSE true END, false)"
    )


def first_truthy(*values: str) -> str:
    """``a or b or ...``: the first truthy variant, else the last one given."""
    result = values[-1]
    for v in reversed(values[:-1]):
        result = f"CASE WHEN {truthy(v)} THEN {v} ELSE {result} END"
    return result


def string_or_null_ok(v: str) -> str:
    """A value that validates as optional text: missing, null or a string."""
    return f"({is_null_or_missing(v)} OR {is_string(v)})"
