"""Parse and serialize records stored in a string column as JSON objects or CSV lines."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)

from tapeline.functions.values import as_column

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Random JSON key that producers cannot predict.
SENTINEL_KEY = f"k{secrets.token_hex(8)}"

# Match a CSV field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on very long fields.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD_AND_COMMA = rf"({QUOTED_FIELD}|[^,]*+),"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, which would re-parse
    the record for each validated field. It does not push a filter below a generator whose output the filter uses.
    """
    return explode(array(value))


def with_json_object(
    df: DataFrame, output_col: str, data_type: str, text: Column | str = "payload"
) -> DataFrame:
    """Parse ``text`` into ``output_col`` as a ``struct<...>`` or ``map<...>``, or null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array and followed by a sentinel
    element. Only a single complete value yields exactly those two elements. The array's key and the sentinel are random,
    so input that closes the array can neither forge the sentinel nor reopen the array. ``from_json`` also returns partial
    results for malformed objects, which can only be detected through the enclosing struct's corrupt-record field.
    """
    is_struct = data_type.startswith("struct<")
    item_type = f"{data_type[:-1]}, {SENTINEL_KEY}: string>" if is_struct else data_type
    wrapped = concat(
        lit(f'{{"{SENTINEL_KEY}":['), text, lit(f',{{"{SENTINEL_KEY}":"end"}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"{SENTINEL_KEY} array<{item_type}>, damaged string",
        STRICT_JSON_OPTIONS,
    )
    items = col(output_col)[SENTINEL_KEY]
    is_valid = (
        col(output_col)["damaged"].isNull()
        & (size(items) == 2)
        & get(items, 1)[SENTINEL_KEY].isNotNull()
    )
    value = items[0].dropFields(SENTINEL_KEY) if is_struct else items[0]
    return df.withColumn(output_col, evaluate_once(parsed)).withColumn(
        output_col, when(is_valid, value)
    )


def struct_type_ddl(field_names: Iterable[str], data_type: str) -> str:
    """Build the DDL string for a struct whose fields all have the same type."""
    return "struct<" + ", ".join(f"`{name}`: {data_type}" for name in field_names) + ">"


def to_json_line(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def holds(variant: Column, *type_names: str) -> Column:
    """Check whether a variant has one of the given types. JSON numbers are ``BIGINT``, ``DECIMAL`` or ``DOUBLE``."""
    return substring_index(schema_of_variant(variant), "(", 1).isin(*type_names)


def parse_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Fields with malformed quoting are left unchanged.

    Unlike ``from_csv``, this needs no fixed column count and distinguishes empty fields from missing trailing fields.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_AND_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = substring(field, lit(2), length(field) - 2)
    return when(
        field.rlike(rf"\A{QUOTED_FIELD}\z"), replace(content, lit('""'), lit('"'))
    ).otherwise(field)
