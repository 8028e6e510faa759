"""ID and tag normalisation, and deterministic holdout splits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    md5,
    nullif,
    substring,
    translate,
    when,
)

_ASCII_WHITE_SPACE = " \t\r\n\f\v"


def trim_white_space(text: Column) -> Column:
    """Strip ASCII whitespace from both ends. Spark's default trim strips only spaces."""
    return btrim(text, lit(_ASCII_WHITE_SPACE))


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`. A `$` anchor would also accept a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def numeric_id(key: Column) -> Column:
    """Cast a key of 1 to 18 ASCII digits to bigint, returning null for any other key."""
    return when(matches(key, "[0-9]{1,18}"), key.try_cast("bigint"))


def normalise_tag(text: Column) -> Column:
    """Lowercase a tag and replace spaces and hyphens with underscores: 'Co-op Play' becomes 'co_op_play'."""
    return translate(lower(text), " -", "__")


def is_held_out(*key_parts: Column | str) -> Column:
    """Return true for a fixed 3/16 of all keys: those whose MD5 digest starts with 0, 1 or 2.

    The split depends only on the key, so it is deterministic across runs, task attempts and SQL engines.
    """
    return substring(md5(concat_ws(":", *key_parts)), 1, 1).isin("0", "1", "2")
