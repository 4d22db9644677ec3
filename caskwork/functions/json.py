"""Strict JSON parsing, on top of a ``from_json`` that lets too much pass.

Each check first tries a cheap test that settles nearly all lines, and parses again only if that fails.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    instr,
    length,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_json_fields(text: Column, names: Sequence[str]) -> Column:
    """A struct with the named top-level fields as text. A repeated field's last value counts."""
    return from_json(
        text,
        ", ".join(f"{name} string" for name in (*names, "_corrupt")),
        JSON_PARSE_OPTIONS,
    )


def is_single_json_object(text: Column, fields: Column) -> Column:
    """Whether the text from which ``fields`` were read is exactly one JSON object.

    ``from_json`` ignores whatever follows the first value. Nothing can if the only closing brace is the last
    character. Other text is parsed as the first element of an array whose second holds the text's own
    hash: if that arrives intact, nothing was left over.
    """
    seal = xxhash64(text).cast("string")
    sealed = concat(lit("["), text, lit(',{"_seal":'), seal, lit("}]"))
    seals = from_json(sealed, "array<struct<_seal string>>", JSON_PARSE_OPTIONS)[
        "_seal"
    ]
    nothing_follows = (instr(text, "}") == length(text)) | F.slice(
        seals, 2, 2
    ).eqNullSafe(array(seal))
    return fields.isNotNull() & fields["_corrupt"].isNull() & nothing_follows


def get_string_field(text: Column, fields: Column, name: str) -> Column:
    """One of the ``fields`` if it is a JSON string, else null. No other JSON value starts with a capital."""
    json_type = schema_of_variant(
        from_json(text, f"{name} variant", JSON_PARSE_OPTIONS)[name]
    )
    return when(
        F.ascii(fields[name]).between(ord("A"), ord("Z")) | (json_type == "STRING"),
        fields[name],
    )
