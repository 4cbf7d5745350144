"""Unit tests for column expressions. The malformed strings are synthetic test data."""

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from placetally.functions import dates, display, numbers, text
from placetally.functions.bins import SIZE_CATEGORIES, Bins
from placetally.functions.urls import AllowList, https_authority, https_host
from placetally.plans.records import head_count, is_valid
from tests import brute_force
from tests.helpers import make_df
from tests.odd_tables import MAX_LONG, POPULATIONS


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps the keys of ``expected`` to its values."""

    def assert_expression_results(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        input_df = make_df(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        results = [row[0] for row in input_df.select(expression("value")).collect()]
        assert dict(zip(expected, results)) == expected

    return assert_expression_results


def test_digits_only_strips_non_digit_characters(check):
    expected = {
        "4,286,800": "4286800",
        "7,654[3]": "76543",
        "2.5 million": "25",
        "-80": "80",
    }
    check(
        text.digits_only,
        expected | {"007": "007", "1\xa0234": "1234", "١٢": "", None: ""},
    )


def test_parsed_population_must_fit_in_bigint(check):
    check(
        head_count,
        {
            "0": 0,
            "": None,
            "n/a": None,
            f"{MAX_LONG:,}": MAX_LONG,
            f"{MAX_LONG + 1:,}": None,
        },
    )


def test_is_valid_matches_reference_population_parser(check):
    texts = [*POPULATIONS, "9" * 18, "9" * 19, "0" * 19, "no digits, but rather long"]
    check(
        is_valid,
        {value: brute_force.parse_population(value) is not None for value in texts},
    )


def test_names_are_truncated_at_first_annotation(check):
    expected = {
        "Kuho[a]": "Kuho",
        "Kuho (north)[b]": "Kuho",
        " [x]Kuho": "",
        "": "",
        None: None,
    }
    check(
        text.before_remarks, expected | {"\xa0a\nb\u2009": "a\nb", "a\u200b": "a\u200b"}
    )


def test_strip_footnotes_ignores_unclosed_brackets(check):
    check(
        text.strip_footnotes,
        {"1[2]3[4": "13[4", "[a[b]c]": "c]", "[" * 5: "[" * 5, None: None},
    )


def test_parses_percentages(check):
    valid_cases = {
        "17.2%": 17.2,
        " 3\xa0% ": 3.0,
        "+4": 4.0,
        "6.": 6.0,
        ".5": 0.5,
        "2.1e-03": 0.0021,
    }
    infinite_cases = {"inf": math.inf, "-Infinity%": -math.inf}
    invalid_cases = dict.fromkeys(
        [None, "", "—", "<0.1%", "nan", "0x1F", "1,2", "1_000", "1d", "٣"]
    )
    check(
        lambda value: numbers.parse_real_number(text.strip_percent_signs(value)),
        valid_cases | infinite_cases | invalid_cases,
    )


def test_parses_integers(check):
    invalid_cases = dict.fromkeys(["1.5", "1e3", "1,200", "", str(MAX_LONG + 1)])
    check(
        numbers.parse_whole_number, {"1200.0": 1200, "+7": 7, "-3": -3} | invalid_cases
    )


def test_in_millions_matches_numpy_rounding(check):
    values = [*range(5_000, 3_000_000, 10_000), -125_000, MAX_LONG]
    check(
        numbers.in_millions,
        {value: np.round(value / 1e6, 2) for value in values},
        "bigint",
    )


def test_absolute_difference_is_exact_and_does_not_overflow(check):
    expected = {MAX_LONG - 1: 1.0, -MAX_LONG: 2.0**64, None: None}
    check(
        lambda value: numbers.absolute_difference(value, lit(MAX_LONG)),
        expected,
        "bigint",
    )


def test_number_formatting_matches_python(check):
    values = [
        0.125,
        2.675,
        1.005,
        -0.001,
        1234567.891,
        9.3e18,
        math.inf,
        -math.inf,
        math.nan,
    ]
    expected = {value: f"{value:.2f}B" for value in values} | {None: None}
    check(lambda value: display.format_fixed(value, 2, "B"), expected, "double")
    check(
        display.thousands_text,
        {Decimal(3 * MAX_LONG): f"{3 * MAX_LONG:,}"},
        numbers.TOTAL_TYPE,
    )


def test_size_category_upper_bounds_are_inclusive(check):
    expected_ordinals = {
        None: None,
        0: None,
        1: 1,
        10**7: 1,
        10**7 + 1: 2,
        10**8: 3,
        5 * 10**8: 4,
        MAX_LONG: 5,
    }
    check(SIZE_CATEGORIES.order, expected_ordinals, "bigint")
    check(
        SIZE_CATEGORIES.label,
        {5 * 10**7: "Mediano", 5 * 10**8 + 1: "Mega Poblado"},
        "bigint",
    )


def test_values_outside_custom_bins_have_no_label(check):
    bins = Bins([0, 1, 2], ["low", "high"])
    check(bins.label, {2.0: "high", 2.5: None, math.nan: None}, "double")


@pytest.mark.parametrize(
    "edges, labels", [([0, 1], []), ([0, 1], ["a", "b"]), ([1, 1], ["a"])]
)
def test_malformed_bins_are_rejected(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_parses_only_valid_dates_in_expected_format(check):
    valid_cases = {"5 Oct 2022": date(2022, 10, 5), "29 Feb 2024": date(2024, 2, 29)}
    invalid_inputs = [
        "29 Feb 2023",
        "0 Jan 2021",
        "1 JUN 2022",
        "1 June 2022",
        "1 Jan 2021\n",
        "",
        None,
    ]
    check(dates.parse_printed_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_ntz_literal_preserves_time_in_session_dst_gap(check):
    dst_gap_time = datetime(2023, 9, 24, 2, 30)
    check(lambda _: dates.timestamp_ntz_literal(dst_gap_time), {"": dst_gap_time})


def test_allow_list_in_lenient_and_strict_modes(check):
    rejected = "domain_not_allowed"
    expected_by_url = {
        "https://en.atlas.test/x": ("accepted", "accepted"),
        "https://guest@atlas.test:443?x": ("accepted", "accepted"),
        "https://atlas.test.mirror.test/": ("accepted", rejected),
        "https://notatlas.test/": ("accepted", rejected),
        "https://ATLAS.TEST/": (rejected, "accepted"),
        "https://other.test/atlas.test": (rejected, rejected),
        "https://": (rejected, rejected),
        "http://atlas.test/": ("not_https", "not_https"),
        None: ("not_https", "not_https"),
    }
    for strict in (False, True):
        allow_list = AllowList(["unused.test", "atlas.test"], strict)
        check(
            allow_list.verdict,
            {url: statuses[strict] for url, statuses in expected_by_url.items()},
        )


def test_extracts_url_authority_and_host(check):
    check(
        https_authority,
        {"https://a@b@Host.test:8#x/y": "a@b@Host.test:8", "ftp://x": None},
    )
    check(
        https_host, {"https://a@b@Host.test:8#x/y": "host.test", "https://a b/": "a b"}
    )


@pytest.mark.parametrize("domains", ["atlas.test", [""]])
def test_allow_list_rejects_bare_string_or_empty_domain(domains):
    with pytest.raises(ValueError):
        AllowList(domains)
