"""Test strict JSON parsing against Python's parser, using synthetic malformed documents."""

import json
import random

from pyspark.sql.functions import concat, length, lit, lpad, when

from playshelf.functions import strict_json
from playshelf.sources.landings import GAMES_TYPE, parse_games
from tests.support import evaluate_column_function

DOCUMENTS = [
    '{"7": [{"appid": 10, "playtime_forever": 0}, {"appid": -3, "playtime_forever": 25, "note": "a\\"b"}]}',
    '{"a": {"b": [1, 2.5e3, null, true], "c": "\\u00e9 }"}, "d": []}',
    '[{"a": 1}, {"b": 2}]',
    '"text"',
    "null",
    "-0.5",
]
JSON_EDGE_CASES = [
    *["", " ", "1 2", "1,2", "1]", "{}]", "{}{}", "{},{}"],
    *["[1,]", "{'a':1}", "NaN", "01", "+1", '"\t"', "/**/1"],
]


def make_corrupted_copies(texts: list[str], num_copies: int) -> list[str]:
    """Return copies of each text with a random substring deleted or replaced by a JSON syntax character."""
    rng = random.Random(5)

    def corrupt(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        end = start + rng.choice([0, 0, 1, 1, 5, len(text)])
        return text[:start] + rng.choice(["", *'{}[],:"\\ 0.e-']) + text[end:]

    return [corrupt(text) for text in texts for _ in range(num_copies)]


def try_parse_json(text: str):
    """Return the parsed value in a single-element list, or an empty list if the text is not strict JSON."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def test_parse_accepts_only_a_single_well_formed_value(spark):
    texts = DOCUMENTS + JSON_EDGE_CASES + make_corrupted_copies(DOCUMENTS, 400)
    actual = evaluate_column_function(
        spark, lambda text: strict_json.parse(text).isNotNull(), texts
    )
    assert dict(zip(texts, actual)) == {
        text: bool(try_parse_json(text)) for text in texts
    }


def test_extract_object_entries_accepts_only_well_formed_objects(spark):
    texts = DOCUMENTS + JSON_EDGE_CASES + make_corrupted_copies(DOCUMENTS, 400)
    actual = evaluate_column_function(
        spark, lambda text: strict_json.extract_object_entries(text)["key"], texts
    )
    expected = [
        next(
            (list(value) for value in try_parse_json(text) if isinstance(value, dict)),
            None,
        )
        for text in texts
    ]
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_read_does_not_coerce_types(spark):
    cases = {
        "7": (7, None, None),
        "-9223372036854775808": (-(2**63), None, None),
        "9223372036854775808": (None, None, None),
        "7.0": (None, None, None),
        "7e0": (None, None, None),
        '"7"': (None, "7", None),
        '"true"': (None, "true", None),
        "false": (None, None, False),
        "null": (None, None, None),
        "[7]": (None, None, None),
        '{"n": 7}': (None, None, None),
    }
    texts = [f'{{"n": {value}, "s": {value}, "b": {value}}}' for value in cases]
    actual = evaluate_column_function(
        spark,
        lambda text: strict_json.read(text, "struct<n:bigint,s:string,b:boolean>"),
        texts,
    )
    assert {
        value: tuple(fields.values()) for value, fields in zip(cases, actual)
    } == cases


def test_parse_games_fast_path_matches_python_parser(spark):
    def to_bigint_or_none(value):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None

    def extract_game_fields(game):
        if isinstance(game, dict):
            return {
                name: to_bigint_or_none(game.get(name))
                for name in ("appid", "playtime_forever")
            }
        return None

    game_arrays = [
        '[{"appid": 10, "playtime_forever": 5}, {"playtime_forever":70,"appid":9223372036854775807}, 3]',
        '[{"\\u0061ppid": "4", "playtime_forever": null}, {"appid": 1, "appid": 2}]',
        '[{"appid" : 5.0, "playtime_forever": true}, {"APPID": 1}]',
    ]
    texts = game_arrays + make_corrupted_copies(game_arrays, 600)
    actual = evaluate_column_function(
        spark, lambda text: parse_games(text, GAMES_TYPE), texts
    )
    expected = [
        next(
            (
                [*map(extract_game_fields, value)]
                for value in try_parse_json(text)
                if isinstance(value, list)
            ),
            None,
        )
        for text in texts
    ]
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_wrap_in_json_object_escapes_key(spark):
    keys = ['a"b', "line\nbreak", "null}", "é😀"]
    actual = evaluate_column_function(
        spark,
        lambda key: strict_json.wrap_in_json_object(key, when(key != "null}", "[1]")),
        keys,
    )
    assert [json.loads(line) for line in actual] == [
        {key: None if key == "null}" else [1]} for key in keys
    ]


def test_escape_numbers_preserves_literals_and_syntax_errors(spark):
    marker = lit("-12")
    numeric_documents = [
        '{"a\\"1.5": [1e999, -0.0, 7, 0.12345678901234567890123], "b": 2E-3}'
    ]
    texts = (
        DOCUMENTS
        + JSON_EDGE_CASES
        + ["{1.5: 2}", "01.5", "1.5.2"]
        + numeric_documents
        + make_corrupted_copies(numeric_documents, 600)
    )
    escaped = evaluate_column_function(
        spark, lambda text: strict_json.escape_numbers(text, marker), texts
    )
    assert [bool(try_parse_json(text)) for text in escaped] == [
        bool(try_parse_json(text)) for text in texts
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: strict_json.restore_numbers(text, marker), escaped
        )
        == texts
    )
    extracted = evaluate_column_function(
        spark,
        lambda text: strict_json.extract_raw_json(text, "x", "y"),
        [f'{{"x": {{"y": {numeric_documents[0]}}}}}'],
    )
    assert extracted == [numeric_documents[0].replace(" ", "")]


def test_read_supports_strings_over_twenty_million_characters(spark):
    def get_parsed_length(suffix):
        line = concat(lit('{"7": "'), lpad(suffix, 21_000_000 + length(suffix), "x"))
        return length(strict_json.read(line, "map<string,string>")["7"])

    assert evaluate_column_function(
        spark, get_parsed_length, ['"}', '"', '"}}', '"}],"items":[1']
    ) == [21_000_000, None, None, None]
