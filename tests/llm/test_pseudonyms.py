"""Test that pseudonyms are valid, consistent, one-to-one and reversible. All PII is synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows
from wordatlas.llm import queries
from wordatlas.llm.feistel import FeistelCipher
from wordatlas.llm.pseudonyms import ALL_KINDS, pseudonymize, depseudonymize
from wordatlas.session import session_settings

KEY = "a key made up for the tests"
PII_VALUES = {
    "4111 1111 1111 1111": "card",
    "4111-1111-1111-1111": "card",
    "378282246310005": "card",
    "4111111111111112": "account",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0100": "phone",
    "212-555-0100": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.41": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Jo.Doe+42@example.com": "email",
}
NON_PII_TEXTS = [
    *(None, "", "No numbers here.", "Version 2.0 of 1999, pi is 3.14159265358979323."),
    *("2023-02-29", "1899-12-31", "31/12/1999", "666-12-3456", "123-00-4567"),
    *("1.2.3.256", "1.02.3.4", "1.2.3.4.5", "+12 345", "me@home"),
    *("DE88370400440532013000", "ab4111111111111111cd", "1" * 20),
]


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def passes_luhn(value: str) -> bool:
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return sum(digit_sums) % 10 == 0


def assert_valid(value: str, kind: str) -> None:
    if kind in ("card", "account"):
        assert passes_luhn(value) == (kind == "card")
    elif kind == "iban":
        assert (
            int("".join(str(int(c, 36)) for c in (value[4:] + value[:4]) if c != " "))
            % 97
            == 1
        )
    elif kind == "ssn":
        assert not re.search("^(000|666|9)|-00-|0000$", value)
    elif kind == "ip":
        ipaddress.IPv4Address(value)
    elif kind == "date":
        date_format = (
            "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
        )
        assert 1900 <= datetime.strptime(value, date_format).year <= 2099


@pytest.fixture(scope="module")
def values() -> dict[str, str]:
    rng, random_values = random.Random(0), {}
    for _ in range(150):
        number = str(rng.randrange(10**12, 10 ** rng.randint(13, 19)))
        random_values[number] = "card" if passes_luhn(number) else "account"
        random_values[str(ipaddress.IPv4Address(rng.getrandbits(32)))] = "ip"
        random_values[str(date(1900, 1, 1) + timedelta(rng.randrange(73_049)))] = "date"
        random_values[
            f"{rng.randint(667, 899)}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
        ] = "ssn"
    return PII_VALUES | random_values


@pytest.fixture(scope="module")
def texts(values) -> list[str | None]:
    long_text = f"{'🎉 word ' * 100_000}{', '.join(values)} at 2024-02-29T10:00:00"
    return [
        *(f"é {value}." for value in values),
        *NON_PII_TEXTS,
        long_text,
        "192.0.2.41",
        "192.0.2.41",
    ]


@pytest.fixture(scope="module")
def found(spark, texts) -> list:
    docs = with_conflicting_columns(make_documents(spark, texts), "pii").repartition(4)
    return sorted(collect_and_check_passthrough(pseudonymize(docs, KEY, ALL_KINDS)))


def test_replaces_pii_with_valid_format_preserving_pseudonyms(values, found):
    for (value, kind), row in zip(values.items(), found):
        assert row.pii == [{"kind": kind, "start": 2, "end": 2 + len(value)}]
        assert row.text[2:-1] != value and shape(row.text) == shape(f"é {value}.")
        assert_valid(row.text[2:-1], kind)


def test_pseudonyms_are_consistent_across_documents_and_formats(values, found):
    pseudonyms = {value: row.text[2:-1] for value, row in zip(values, found)}
    assert extract_digits(pseudonyms["4111 1111 1111 1111"]) == extract_digits(
        pseudonyms["4111-1111-1111-1111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0100"]) == "1" + extract_digits(
        pseudonyms["212-555-0100"]
    )
    masked_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{masked_date:%d.%m.%Y}",
        f"{masked_date:%m/%d/%Y}",
    )
    assert (
        found[-3].text
        == f"{'🎉 word ' * 100_000}{', '.join(pseudonyms.values())} at {masked_date}T10:00:00"
    )
    assert [
        found[-3].text[span["start"] : span["end"]] for span in found[-3].pii[:-1]
    ] == [*pseudonyms.values()]
    assert found[-1].text == found[-2].text == pseudonyms["192.0.2.41"]


def test_invalid_values_and_non_pii_texts_are_unchanged(values, found):
    assert [(row.text, row.pii) for row in found[len(values) : -3]] == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_depseudonymize_restores_original_texts(spark, texts, found):
    docs = make_documents(spark, (row.text for row in found)).repartition(4)
    restored_df = depseudonymize(docs, KEY, ALL_KINDS)
    assert [row.text for row in sorted(rows(restored_df))] == texts


def test_pii_kind_selection_and_empty_input(spark):
    docs = make_documents(spark, ["192.0.2.41 on 2024-02-29"])
    assert rows(pseudonymize(docs, KEY, ["ip"]))[0].text.endswith(" on 2024-02-29")
    assert rows(pseudonymize(docs.limit(0), KEY, ["email"])) == []
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(docs, KEY, ["name"])


def test_query_uses_key_from_session_config_and_skips_invalid_checksums(
    spark, tmp_path, found
):
    invalid_card = " 4111111111111112"
    make_documents(spark, ["192.0.2.41" + invalid_card]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with session_settings(spark, {queries.PSEUDONYM_SECRET_CONF: KEY}):
        (row,) = rows(queries.pseudonymized_documents(spark, tmp_path))
    assert (row.text, row.n_pii, row.n_ip, row.spans) == (
        found[-1].text + invalid_card,
        1,
        1,
        "ip:0:10",
    )


def test_feistel_cipher_produces_distinct_permutation_per_key(spark):
    permuted_cols = [
        FeistelCipher(key).permute_number(col("id"), 17, 31, lit("t")).alias(key)
        for key in "ab"
    ]
    perm_a, perm_b = zip(*rows(spark.range(17 * 31).select(*permuted_cols)))
    assert sorted(perm_a) == sorted(perm_b) == list(range(17 * 31))
    assert sum(a == b for a, b in zip(perm_a, perm_b)) < 10


def test_iban_pseudonym_is_independent_of_trailing_text(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    ibans += ["PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"]
    suffixes = ["", " 100 EUR", " 2500", " SEPA"]
    texts = [", ".join(iban + suffix for suffix in suffixes) for iban in ibans]
    masked_texts = [
        row.text for row in rows(pseudonymize(make_documents(spark, texts), KEY))
    ]
    for iban, text in zip(ibans, masked_texts, strict=True):
        pseudonym = text[: len(iban)]
        assert pseudonym != iban and text == ", ".join(
            pseudonym + suffix for suffix in suffixes
        )
    assert [
        row.text
        for row in rows(depseudonymize(make_documents(spark, masked_texts), KEY))
    ] == texts
