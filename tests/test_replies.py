"""Tests for LLM reply parsing, checked against Python's standard library parsers. All replies are synthetic."""

import json
import re
import sys
from io import BytesIO
from unittest.mock import Mock

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_sorted_tuples
from tillcast.functions.numbers import format_decimal, round_to_units
from tillcast.functions.replies import parse_json_entries, get_last_entry, reply_units
from tillcast.language.backends import LiveBackend
from tillcast.language.clients import ChatClient, CommandClient
from tillcast.session import local_table

FRAGMENTS = [
    *"{}[],:\"\\'\n\t x0-",
    '"a"',
    '"a":',
    "null",
    "NaN",
    "01",
    "1.",
    "1e5",
    "/**/",
    "\\q",
    "\\u12",
    "{}",
]
OBJECTS = [
    "{}",
    '{"a":"x"}',
    '{"b":[1,{"a":2}],"a":"y"}',
    '{"a":null,"a":"\\u00e9"}',
    '{"a":{"b":"c"},"c":-1.5}',
]

batch_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, texts, *expressions):
    df = local_table(spark, [{"reply": text} for text in texts], "reply string")
    return [tuple(row) for row in df.select(*expressions).collect()]


def parse_strict_json_object(text: str) -> dict | None:
    try:
        parsed = json.loads(text, parse_constant=Mock(side_effect=ValueError))
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_only_complete_valid_json_objects_are_parsed(spark):
    insertions = [
        text[:i] + token + text[i:]
        for text in OBJECTS
        for i in range(len(text) + 1)
        for token in FRAGMENTS
    ]
    deletions = [
        text[:i] + suffix
        for text in OBJECTS
        for i in range(len(text))
        for suffix in ("", text[i + 1 :])
    ]
    texts = [
        *OBJECTS,
        *insertions,
        *deletions,
        '{"a":1},{"digest":"0"}]}',
        "null",
        "3",
        '"a"',
        "[]",
    ]
    entries = parse_json_entries(F.col("reply"))
    actual = evaluate(
        spark, texts, entries.isNotNull(), get_last_entry(entries, F.lit("a"))["value"]
    )
    for text, (is_valid, value) in zip(texts, actual, strict=True):
        expected = parse_strict_json_object(text)
        assert is_valid == (expected is not None), text
        if expected and isinstance(expected.get("a"), str):
            assert value == expected["a"], text


@batch_settings
@given(
    st.lists(
        st.text("0012399 .,-x٣", max_size=8) | st.text("09", min_size=18, max_size=22),
        min_size=50,
    )
)
def test_forecast_is_parsed_from_first_digit_sequence(spark, texts):
    matches = [re.search("[0-9]+", text) for text in texts]
    expected = [
        (int(match[0]) if match and int(match[0]) < 2**63 else None,)
        for match in matches
    ]
    assert evaluate(spark, texts, reply_units(F.col("reply"))) == expected


def test_rounds_half_to_even(spark):
    expressions = [
        round_to_units(F.lit(2.5)),
        round_to_units(F.lit(3.5)),
        format_decimal(F.lit(0.125), 2),
    ]
    assert evaluate(spark, [""], *expressions) == [(2, 4, "0.12")]


def test_command_client_returns_stdout_and_failures_affect_only_their_row(spark):
    backend = LiveBackend.of(
        CommandClient([sys.executable, "-c", "print(int(input()) * 2)"])
    )
    prompts = local_table(spark, [{"prompt": "21"}, {"prompt": "x"}], "prompt string")
    assert collect_sorted_tuples(backend.answer(prompts)) == [
        ("21", "42\n"),
        ("x", None),
    ]


def test_chat_client_uses_chat_completions_api(monkeypatch):
    urlopen = Mock(
        return_value=BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')
    )
    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    assert (
        ChatClient(
            "http://models.example/v1/chat/completions", "small", json_mode=True
        )("Hello")
        == "{}"
    )
    assert json.loads(urlopen.call_args.args[0].data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "Hello"}],
        "response_format": {"type": "json_object"},
    }
