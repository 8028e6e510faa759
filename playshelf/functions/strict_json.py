"""Strict JSON parsing that runs entirely in the JVM.

Spark's built-in JSON functions ignore trailing text and coerce between strings and numbers. Crawled data needs
stricter handling: malformed documents must be detected, and a type mismatch must null out only that field.

Spark stops parsing after the first complete value, so these functions wrap the text in an array together with
a sentinel, the hash of the text. The sentinel is at its expected index only if the text was exactly one value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    left,
    length,
    lit,
    map_contains_key,
    map_entries,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from playshelf.functions.reuse import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    "maxStringLen": str(2**31 - 1),
}

# try_parse_json rejects strings longer than this and, unlike from_json, has no option to raise the limit.
_MAX_PLAIN_STRING_LENGTH = 20_000_000

# From the end of the previous match, captures the text before the next float literal, then the literal itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)


def parse(text: Column, schema: str = "variant") -> Column:
    """Parse `text` and cast it to `schema`, returning SQL null unless it is exactly one well-formed JSON value.

    The cast coerces scalars, such as "7" to 7. Use `read` to avoid type coercion.
    """
    sentinel = xxhash64(text)
    wrapped = concat(
        lit("["),
        sentinel.cast("string"),
        lit(","),
        text,
        lit(","),
        sentinel.cast("string"),
        lit("]"),
    )
    parsed_large = from_json(
        concat(lit('{"items":'), wrapped, lit("}")),
        "items variant",
        _STRICT_JSON_OPTIONS,
    )["items"]
    parsed = when(
        octet_length(text) > _MAX_PLAIN_STRING_LENGTH, parsed_large
    ).otherwise(try_parse_json(wrapped))

    def unwrap_if_valid(items: Column) -> Column:
        opening, closing = (
            try_variant_get(items, path, "bigint") for path in ("$[0]", "$[2]")
        )
        return when(
            (opening == sentinel) & (closing == opening),
            try_variant_get(items, "$[1]", schema),
        )

    return let(parsed, unwrap_if_valid)


def scalar(value: Column, sql_type: str) -> Column:
    """Extract a variant as 'string', 'boolean' or 'bigint' without coercion, returning null on a type mismatch.

    A bigint is a number with no fraction or exponent that fits in 64 bits.
    """
    return when(
        schema_of_variant(value) == sql_type.upper(),
        try_variant_get(value, "$", sql_type),
    )


def _with_variant_scalars(data_type: DataType) -> DataType:
    match data_type:
        case MapType():
            return MapType(
                data_type.keyType, _with_variant_scalars(data_type.valueType)
            )
        case ArrayType():
            return ArrayType(_with_variant_scalars(data_type.elementType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _with_variant_scalars(field.dataType))
                    for field in data_type
                ]
            )
    return VariantType()


def _with_typed_scalars(value: Column, data_type: DataType) -> Column:
    match data_type:
        case MapType():
            return transform_values(
                value, lambda _, item: _with_typed_scalars(item, data_type.valueType)
            )
        case ArrayType():
            return transform(
                value, lambda item: _with_typed_scalars(item, data_type.elementType)
            )
        case StructType():
            fields = (
                _with_typed_scalars(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
    return scalar(value, data_type.simpleString())


def read(text: Column, schema: str) -> Column:
    """Parse like from_json, but return null for malformed text and null out any value of the wrong type."""
    data_type = DataType.fromDDL(schema)
    untyped = parse(text, _with_variant_scalars(data_type).simpleString())
    return let(untyped, lambda document: _with_typed_scalars(document, data_type))


def escape_numbers(text: Column, sentinel: Column) -> Column:
    """Quote each JSON number that has a fraction or exponent, prefixing it with `sentinel`, a hash of the document.

    Spark would otherwise reformat these numbers as doubles when reading a value as text. Malformed JSON stays malformed.
    """
    return regexp_replace(
        text, lit(_NEXT_FLOAT_PATTERN), concat(lit('$1"#'), sentinel, lit('#$2"'))
    )


def restore_numbers(text: Column, sentinel: Column) -> Column:
    """Reverse `escape_numbers` on any fragment of its output."""
    # JSON cannot contain raw control characters, so replacing the sentinel with one lets all rows share a regex.
    marked = replace(text, concat(lit('"#'), sentinel, lit("#")), lit("\x01"))
    return regexp_replace(marked, '\x01([^"]*)"', "$1")


def extract_raw_json(text: Column, *path: str) -> Column:
    """Extract the array or object at a path of field names in well-formed `text`, preserving number formatting."""
    sentinel = xxhash64(text).cast("string")
    schema = "string"
    for name in reversed(path):
        schema = f"struct<{name}:{schema}>"
    value = from_json(escape_numbers(text, sentinel), schema, _STRICT_JSON_OPTIONS)
    for name in path:
        value = value[name]
    return restore_numbers(value, sentinel)


def extract_object_entries(text: Column) -> Column:
    """Return an object's (key, value) entries as strings in source order, or null unless `text` is one object."""
    sentinel = xxhash64(text).cast("string")
    marker = concat(lit('{"'), sentinel, lit('":null}'))
    wrapped = concat(
        lit('{"items":['), marker, lit(","), text, lit(","), marker, lit("]}")
    )

    def unwrap_if_valid(document: Column) -> Column:
        opening, content, closing = (
            get(document["items"], position) for position in range(3)
        )
        has_sentinels = map_contains_key(opening, sentinel) & map_contains_key(
            closing, sentinel
        )
        return when(document["fault"].isNull() & has_sentinels, map_entries(content))

    return let(
        from_json(
            wrapped,
            "items array<map<string,string>>, fault string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap_if_valid,
    )


def strip_line_breaks(json_text: Column) -> Column:
    """Replace line breaks with spaces. This is safe for well-formed JSON, where they only occur between tokens."""
    return replace(replace(json_text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def wrap_in_json_object(key: Column, value_json: Column) -> Column:
    """Build the JSON string {key: value} from an already serialized value. A null value is written as null."""
    template = to_json(create_map(key.cast("string"), lit(None).cast("string")))
    prefix = left(template, length(template) - len("null}"))
    return concat(prefix, coalesce(value_json, lit("null")), lit("}"))
