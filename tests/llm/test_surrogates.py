"""All names, addresses and numbers in these tests are synthetic."""

import re

import pytest

from tests.llm.support import EDGE_CASE_DOCS, documents, stored, add_conflicting_columns
from tests.support import collect_sorted_tuples
from tillcast.llm import queries
from tillcast.llm.entities import (
    GIVEN_NAMES,
    PII_PREFILTER_PATTERN,
    find_mentions,
    generate_surrogate,
    luhn_check_digit,
)
from tillcast.llm.surrogates import replace_personal_data

EXAMPLES = {
    "Write to Jo.81@Mail7.example.com.": [("email", "Jo.81@Mail7.example.com")],
    "😀 +1 (988) 555-2485, or 988.555.2485": [
        ("phone", "(988) 555-2485"),
        ("phone", "988.555.2485"),
    ],
    "+33 1 99 00 12 34 and +4930123456": [
        ("phone", "1 99 00 12 34"),
        ("phone", "30123456"),
    ],
    "4111 1111 1111 1111 from 192.0.2.15.": [
        ("card", "4111 1111 1111 1111"),
        ("ip_address", "192.0.2.15"),
    ],
    "GB82 WEST 1234 5698 7654 32, 900-12-3456": [
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("national_id", "900-12-3456"),
    ],
    "Dr. Anna Weber. Ask Weber": [
        ("given_name", "Anna"),
        ("surname", "Weber"),
        ("surname", "Weber"),
    ],
    "Frau Müller-Lang": [("surname", "Müller-Lang")],
    "Version 1.2.3.4.5 of 2024-01-05 cost 1234567890123 in Annapolis, said The Times": [],
}


def shape(text):
    return re.sub(
        r"\d",
        "9",
        re.sub(r"[^\W\d]", lambda match: "A" if match[0].isupper() else "a", text),
    )


def replaced(spark, texts, key="key"):
    return [
        row.text
        for row in replace_personal_data(documents(spark, texts), key)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("text", EXAMPLES)
def test_detects_pii_mentions(text):
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in find_mentions(text)
    ] == EXAMPLES[text]
    assert re.search(PII_PREFILTER_PATTERN, text) or not EXAMPLES[text]


def test_surrogates_preserve_kind_and_format_and_depend_on_key(spark):
    texts = list(EXAMPLES)[:5]
    results = replaced(spark, texts)
    for text, result, other_key_result in zip(
        texts, results, replaced(spark, texts, "other key")
    ):
        assert shape(result) == shape(text) and result != other_key_result
        assert [mention.kind for mention in find_mentions(result)] == [
            kind for kind, _ in EXAMPLES[text]
        ]
        assert not any(original in result for _, original in EXAMPLES[text])
    card = find_mentions(results[3])[0].value
    assert luhn_check_digit(card[:-1]) == card[-1]
    assert len({mention.value for mention in find_mentions(results[1])}) == 1


def test_name_surrogates_are_consistent_and_preserve_gender_and_script(spark):
    first, second, russian = replaced(
        spark, ["Anna Weber met Klaus Weber", "Ms. Weber , or Anna", "Ольга Петрова"]
    )
    (female_name, surname, _, male_name, repeated_surname), (
        russian_name,
        russian_surname,
    ) = (first.split(), russian.split())
    assert female_name in set(GIVEN_NAMES["latin", "female"].split()) - {"Anna"}
    assert male_name in set(GIVEN_NAMES["latin", "male"].split()) - {"Klaus"}
    assert (
        surname == repeated_surname != "Weber"
        and second == f"Ms. {surname} , or {female_name}"
    )
    assert russian_name in GIVEN_NAMES["cyrillic", "female"].split()
    assert (
        re.fullmatch("[А-Я][а-я]{3}ова", russian_surname)
        and russian_surname != "Петрова"
    )


def test_surrogate_collisions_are_resolved_in_small_value_space(spark):
    surnames = [consonant + vowel for consonant in "BDFGKLNPTW" for vowel in "aeiou"]
    assert len(
        {generate_surrogate("surname", name.lower(), 0, b"key") for name in surnames}
    ) < len(surnames)
    results = replaced(spark, [f"Mr. {name}" for name in surnames])
    assert len(set(results)) == len(surnames) and not {
        result[4:] for result in results
    } & set(surnames)


@pytest.mark.usefixtures("all_keys_hot")
def test_handles_edge_case_rows(spark):
    pii_docs = [
        (50, "é a@b.example"),
        (50, "é a@b.example"),
        (50, "a@b.example!"),
        (None, "😀 a@b.example " * 5_000),
    ]
    result_df = replace_personal_data(
        add_conflicting_columns(documents(spark, [*EDGE_CASE_DOCS, *pii_docs])), "key"
    )
    surrogate = generate_surrogate("email", "a@b.example", 0, b"key")
    expected = [
        (row[0], row[1] and row[1].replace("a@b.example", surrogate), "mine")
        for row in (*EDGE_CASE_DOCS, *pii_docs)
    ]
    assert collect_sorted_tuples(result_df.select("doc_id", "text", "`a.b`")) == sorted(
        expected, key=repr
    )


def test_query_replaces_all_pii_and_preserves_other_text(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in stored(corpus)}
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    rows = queries.personal_data_surrogates(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        assert not any(
            value in row.text for value in pii_pattern.findall(texts[row.doc_id])
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), "key").isEmpty()
