"""Test that pseudonyms preserve format, linkability and validity. All PII and keys are synthetic."""

import re
from datetime import datetime

import pytest

from starloom.llm.feistel import FeistelCipher
from starloom.llm.pseudonyms import pseudonymise, depseudonymise
from starloom.llm.queries import KEY_ENV_VAR, pseudonymised_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    read_sample_column,
)
from tests.support import sample_dir

KEY = "a key made up for the test"

PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "social_security": ["123-45-6789"],
    "phone": ["+1 (212) 555-0100", "212.555.0100", "+12125550100", "+44 20 7946 0000"],
    "ip_address": ["192.0.2.17"],
    "date": ["2020-02-29", "29.02.2020", "02/29/2020", "29/02/2020"],
    "email": ["Some.One7@mail.example.com", "some.one7@mail.example.com"],
    "secret": ["password=madeup1234", "AKIA" + "MADEUP" * 2 + "0000"],
}

NON_PII_TEXTS = [
    "4111111111111112 DE88370400440532013000 666-12-3456 +0 212 555 0100",
    "256.1.1.1 1.2.3.4.5 01.2.3.4 2021-02-29 1850-01-01 x4111111111111111",
    "Version 2.0 costs 1234.50, password: forgotten, at @home",
]


def run_pseudonymise(spark, texts, key=KEY):
    return collect_sorted(pseudonymise(make_corpus(spark, texts), key))


def to_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    encrypted = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(encrypted) == list(range(size))
    assert [
        FeistelCipher(KEY, inverse=True).number(i, size, "tweak") for i in encrypted
    ] == sorted(encrypted)


def test_pseudonyms_preserve_format_and_are_reversible(spark):
    kinds = [kind for kind, values in PII_VALUES.items() for _ in values]
    texts = [f"é\n{value}, end." for values in PII_VALUES.values() for value in values]
    rows = run_pseudonymise(spark, texts)
    other_key_rows = run_pseudonymise(spark, texts, "another made-up key")
    for row, other_row, text, kind in zip(rows, other_key_rows, texts, kinds):
        assert len({text, row["text"], other_row["text"]}) == 3 and to_format_mask(
            row["text"]
        ) == to_format_mask(text)
        assert row["pseudonyms"] == [
            {"kind": kind, "start": 3, "end": len(text.encode()) - 6}
        ]
    # The round trip also checks validity, since only valid pseudonyms are detected again.
    restored = collect_sorted(
        depseudonymise(make_corpus(spark, [row["text"] for row in rows]), KEY)
    )
    assert [row["text"] for row in restored] == texts


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%Y-%m-%dT%H:%M",
    ]
    dates = [
        datetime(2020, 2, 29).strftime(date_format) for date_format in date_formats
    ]
    values = PII_VALUES["card"][:2] + PII_VALUES["phone"][:3] + dates
    texts = [row["text"] for row in run_pseudonymise(spark, values)]
    numbers = [re.sub(r"\D", "", text)[-10:] for text in texts[:5]]
    assert numbers[0] == numbers[1] and numbers[2] == numbers[3] == numbers[4]
    assert (
        len(
            set(map(datetime.strptime, texts[5:], date_formats))
            - {datetime(2020, 2, 29)}
        )
        == 1
    )
    assert not set(texts) & set(dates)


def test_values_failing_validation_are_unchanged(spark):
    texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        "1" * 100_000,
        "a." * 50_000 + "@",
        "1 " * 50_000,
    ]
    assert [
        (row["text"], row["pseudonyms"]) for row in run_pseudonymise(spark, texts)
    ] == [(text, []) for text in texts]


def test_sample_contact_details_are_replaced_and_recoverable(spark, monkeypatch):
    monkeypatch.setenv(KEY_ENV_VAR, KEY)
    texts = read_sample_column("documents", scale="sf0.01")
    rows = collect_sorted(pseudonymised_texts(spark, sample_dir("sf0.01")))
    contacts = re.findall(
        r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", " ".join(texts)
    )
    output_text = " ".join(row["text"] for row in rows)
    assert contacts and not [contact for contact in contacts if contact in output_text]
    restored = collect_sorted(
        depseudonymise(make_corpus(spark, [row["text"] for row in rows]), KEY)
    )
    assert [row["text"] for row in restored] == texts
