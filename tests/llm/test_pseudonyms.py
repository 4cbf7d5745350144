"""Tests for PII pseudonymization. All names, numbers and dates are synthetic."""

import ipaddress
import re
from contextlib import suppress
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from placetally.llm import feistel, jobs
from placetally.llm.pseudonyms import pseudonymize
from tests.helpers import make_df, get_query_plan, setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    read_sample_table,
)


def passes_luhn(number: str) -> bool:
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[0::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97 == 1
    )


def make_format_validator(pattern: str, check=lambda _: True):
    return lambda value: re.fullmatch(pattern, value) and check(value)


def make_date_validator(date_format: str):
    return lambda value: 1900 <= datetime.strptime(value, date_format).year < 2100


VALID_PII_CASES = [
    ("card", "4111111111111111", make_format_validator(r"\d{16}", passes_luhn)),
    (
        "card",
        "4111-1111-1111-1111",
        make_format_validator(r"(\d{4}-){3}\d{4}", passes_luhn),
    ),
    (
        "card",
        "3782 822463 10005",
        make_format_validator(r"\d{4} \d{6} \d{5}", passes_luhn),
    ),
    (
        "iban",
        "DE89 3704 0044 0532 0130 00",
        make_format_validator(r"DE\d\d( \d{4}){4} \d\d", passes_mod_97),
    ),
    (
        "iban",
        "GB82WEST12345698765432",
        make_format_validator(r"GB\d\dWEST\d{14}", passes_mod_97),
    ),
    (
        "ssn",
        "667-45-6789",
        make_format_validator(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ),
    ("phone", "+1 (202) 555-0143", make_format_validator(r"\+1 \(\d{3}\) \d{3}-\d{4}")),
    ("phone", "202.555.0143", make_format_validator(r"\d{3}\.\d{3}\.\d{4}")),
    ("phone", "+44 20 7946 0958", make_format_validator(r"\+44 \d\d \d{4} \d{4}")),
    ("ipv4", "192.0.2.17", ipaddress.IPv4Address),
    ("date", "2024-02-29", make_date_validator("%Y-%m-%d")),
    ("date", "29.02.2024", make_date_validator("%d.%m.%Y")),
    ("date", "12/31/2099", make_date_validator("%m/%d/%Y")),
    ("date", "1 January 1900", make_date_validator("%d %B %Y")),
    ("date", "15 Oct 2022", make_date_validator("%d %b %Y")),
    ("date", "March 7, 1985", make_date_validator("%B %d, %Y")),
    (
        "email",
        "kim.lee42@mail.example.com",
        make_format_validator(r"[a-z]{3}\.[a-z]{3}\d\d@mail\.example\.com"),
    ),
]

PII_NEAR_MISSES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-45-6789 123-00-6789 123-45-0000",
    "300.1.2.3 and 1.2.3.4.5",
    "2023-02-29, 31.04.2020 or 1 May 1850",
    "13/13/1980, 31/4/2020, 1985/02/30 or Feb 30, 1985",
    "f4111111111111111 4111111111111111f",
    "Version 2.0 costs 1,200 @ 5%",
    "7" * 50_000,
]


def test_pseudonyms_are_format_preserving_consistent_and_reversible(spark):
    texts = [f"é ({value}), {value}." for _, value, _ in VALID_PII_CASES]
    pseudonymized_df = pseudonymize(make_documents(spark, texts), "key")
    results = collect_by_doc_id(pseudonymized_df, "text", "pseudonyms")
    mapping = {}
    for (kind, value, is_valid), (text, pseudonyms) in zip(VALID_PII_CASES, results):
        mapping[value] = pseudonyms[0].value
        assert (
            pseudonyms == [(kind, mapping[value])] * 2
            and text == f"é ({mapping[value]}), {mapping[value]}."
        )
        assert mapping[value] != value and is_valid(mapping[value]), value

    assert (
        mapping["4111-1111-1111-1111"].replace("-", "") == mapping["4111111111111111"]
    )
    assert re.sub(r"\D", "", mapping["+1 (202) 555-0143"])[1:] == mapping[
        "202.555.0143"
    ].replace(".", "")
    assert mapping["2024-02-29"].split("-") == mapping["29.02.2024"].split(".")[::-1]
    assert "Python" not in get_query_plan(
        pseudonymized_df
    ) and "Exchange" not in get_query_plan(pseudonymized_df)

    reloaded_df = make_documents(spark, [text for text, _ in results])
    assert (
        collect_by_doc_id(pseudonymize(reloaded_df, "key", inverse=True), "text")
        == texts
    )
    assert not set(
        collect_by_doc_id(pseudonymize(reloaded_df, "other key", inverse=True), "text")
    ) & set(texts)


def test_date_pseudonyms_are_reversible_and_consistent_across_formats(spark):
    def format_variants(day: datetime) -> list[str]:
        a, b = (day.day, day.month) if day.day > 12 else (day.month, day.day)
        return [
            f"{day:%Y-%m-%d}",
            f"{day:%Y/%m/%d}",
            f"{day.year}/{day.month}/{day.day}",
            f"{day.month}/{day.day}/{day.year}",
            f"{a:02}/{b:02}/{day.year}",
            f"{a}/{b}/{day.year}",
            f"{day:%b} {day.day}, {day.year}",
        ]

    def parse_date(value: str) -> datetime:
        for date_format in (
            "%Y-%m-%d",
            "%Y/%m/%d",
            "%m/%d/%Y",
            "%d/%m/%Y",
            "%b %d, %Y",
        ):
            with suppress(ValueError):
                return datetime.strptime(value, date_format)
        return datetime.strptime(value, "%B %d, %Y")

    days = [datetime(1980, 12, 25) + timedelta(73 * n) for n in range(60)]
    docs = make_documents(spark, ["; ".join(format_variants(day)) for day in days])
    pseudonymized_texts = collect_by_doc_id(pseudonymize(docs, "key"), "text")
    restored_texts = collect_by_doc_id(
        pseudonymize(make_documents(spark, pseudonymized_texts), "key", inverse=True),
        "text",
    )
    for day, pseudonymized, restored in zip(
        days, pseudonymized_texts, restored_texts, strict=True
    ):
        pseudonym_dates = set(map(parse_date, pseudonymized.split("; ")))
        assert len(pseudonym_dates) == 1 and day not in pseudonym_dates
        assert set(map(parse_date, restored.split("; "))) == {day}


def test_near_misses_and_edge_case_texts_are_unchanged(spark):
    texts = PII_NEAR_MISSES + EDGE_CASE_TEXTS
    result_df = pseudonymize(make_documents(spark, texts), "key")
    assert collect_by_doc_id(result_df, "text", "pseudonyms") == [
        (text, []) for text in texts
    ]


def test_adjacent_values_are_detected_separately(spark):
    text = " ".join(value for _, value, _ in VALID_PII_CASES) + " 2020-01-05T10:30"
    (pseudonyms,) = collect_by_doc_id(
        pseudonymize(make_documents(spark, [text]), "key"), "pseudonyms"
    )
    assert [entry.kind for entry in pseudonyms] == [
        kind for kind, _, _ in VALID_PII_CASES
    ] + ["date"]


def test_feistel_network_permutes_full_mixed_radix_domain(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(26))]
    domain_df = make_df(spark, [(symbols,) for symbols in domain], "symbols array<int>")
    permuted_col = feistel.permute(col("symbols"), lit([3, 10, 26]), "key")
    pairs = domain_df.select("symbols", permuted_col).collect()
    assert sorted(permuted for _, permuted in pairs) == domain
    assert sum(original == permuted for original, permuted in pairs) < 8


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents(spark, []), "")


def test_job_replaces_only_pii_in_sample_data(spark, data_dir):
    pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\d+(?:\.\d+){3}|\b\d{16}\b"
    with setting(spark, jobs.PSEUDONYM_KEY_SETTING, "key"):
        results = collect_by_doc_id(
            jobs.pseudonymized_documents(spark, data_dir), "text", "n_pseudonyms"
        )
    for row, (text, count) in zip(
        read_sample_table(data_dir, "documents"), results, strict=True
    ):
        pii_values = [
            v
            for v in re.findall(pattern, row["text"])
            if not v.isdigit() or passes_luhn(v)
        ]
        assert count == len(pii_values) and not any(
            value in text for value in pii_values
        )
        assert re.sub(pattern, "", text) == re.sub(pattern, "", row["text"])
