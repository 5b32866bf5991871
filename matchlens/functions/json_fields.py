"""Strictly typed reads from VARIANT values parsed out of match documents.

A JSON integer is read as an integer only when it is written as one and fits
the target width: '"7"', '1.0', null, a missing key or a larger number all
read as null. Missing and explicit null are told apart by the value's type
tag: a missing key has no type (SQL null), an explicit null has type VOID.
Each helper returns a SQL expression string so it can be used inside
higher-order lambdas such as transform().
"""

from __future__ import annotations


# A text is read as the first of two elements of an array. Whatever follows its
# value, which the parser would pass over, leaves the array with other elements.
def _framed(text: str) -> str:
    return f"'[' || {text} || ',\"end\"]'"


def document(text: str) -> str:
    """VARIANT of a text that is one JSON value and repeats no key, else NULL."""
    frame = f"try_parse_json({_framed(text)})"
    return (f"transform(array({frame}), v -> IF(try_variant_get(v, '$[1]', 'string') = 'end' "
            f"AND variant_get(v, '$[2]') IS NULL, variant_get(v, '$[0]'), NULL))[0]")


def is_json(text: str) -> str:
    """Whether a text is one JSON value, repeated keys allowed; FALSE for NULL."""
    options = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    return (f"coalesce(transform(array(from_json({_framed(text)}, 'array<string>', {options})), "
            f"a -> size(a) = 2 AND a[1] = 'end')[0], false)")


def vtype(var: str, path: str) -> str:
    """Type tag of the value at path: 'BIGINT', 'STRING', 'VOID', ... or NULL if missing."""
    return f"schema_of_variant(variant_get({var}, '{path}'))"


def strict_int(var: str, path: str) -> str:
    return f"IF({vtype(var, path)} = 'BIGINT', try_variant_get({var}, '{path}', 'int'), NULL)"


def strict_long(var: str, path: str) -> str:
    return f"IF({vtype(var, path)} = 'BIGINT', try_variant_get({var}, '{path}', 'bigint'), NULL)"


def strict_bool(var: str, path: str) -> str:
    return f"IF({vtype(var, path)} = 'BOOLEAN', variant_get({var}, '{path}', 'boolean'), NULL)"


def strict_string(var: str, path: str) -> str:
    return f"IF({vtype(var, path)} = 'STRING', variant_get({var}, '{path}', 'string'), NULL)"


def value_state(var: str, path: str, expected: str) -> str:
    """'string'/'null'/'invalid'-style state: expected type, explicit null, or anything else."""
    t = vtype(var, path)
    return f"CASE WHEN {t} = '{expected}' THEN 'value' WHEN {t} = 'VOID' THEN 'null' ELSE 'invalid' END"
