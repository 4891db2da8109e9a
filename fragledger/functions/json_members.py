"""Strict, typed access to the fields of a JSON object.

A field declared as STRING coerces any value to text, so ``12`` and ``"12"`` are indistinguishable.
When the JSON type matters, declare the field as VARIANT and use one of the extractors below.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-configurable Spark limits: field name length in characters and VARIANT size in bytes.
MAX_NAME_LENGTH = 50_000
MAX_VARIANT_BYTES = 128 * 2**20

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNLIMITED_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)


def parse_json_object(
    text: Column, fields_ddl: str, projection: Callable[[Column], list[Column]]
) -> Column:
    """Parse ``text`` with the schema ``fields_ddl`` and expand it to the ``projection`` columns.

    All columns are null unless the text is exactly one JSON object. The result is a generator
    expression, which acts as an optimiser barrier so that downstream filters do not reparse it.
    """
    # Spark stops parsing after the first complete value. Wrapping the text in an array makes
    # trailing garbage a syntax error, and a checksum sentinel verifies that all input was consumed.
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
    )
    schema = f"ARRAY<STRUCT<{fields_ddl}, _seal: BIGINT>>"
    parsed = F.from_json(
        wrapped, schema, _STRICT_JSON_OPTIONS | _UNLIMITED_SIZE_OPTIONS
    )

    def project_if_valid(values: Column) -> Column:
        obj, sentinel = F.get(values, 0), F.get(values, 1)
        return F.when(
            obj.isNotNull() & (sentinel["_seal"] == checksum),
            F.struct(*projection(obj)),
        )

    return F.inline(F.transform(F.array(parsed), project_if_valid))


def extract_string(field: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def extract_integer(field: Column) -> Column:
    """Return the field's exact value if it is a JSON integer that fits a BIGINT, otherwise null."""
    return F.when(F.schema_of_variant(field) == "BIGINT", field.try_cast("bigint"))
