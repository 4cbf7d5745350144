"""Check repairs that reparse raw records. The malformed population values are synthetic."""

from datetime import datetime

from placetally.jobs import JOBS
from placetally.plans.repairs import find_misparsed_populations
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df, rows_of

MISPARSED_CASES = {
    "7,654[3]": (76543, 7654, "footnote"),
    "479\xa0336[77]": (47933677, 479336, "footnote"),
    "no data[9]": (9, None, "footnote"),
    "2.5 million": (25, 2_500_000, "scale_word"),
    "c. 1.005 billion[2]": (10052, 1_005_000_000, "scale_word"),
    "99999999999 billion": (99999999999, None, "scale_word"),
    "2.5 Million": (25, 2_500_000, "scale_word"),
    "2,5 million": (25, 2_500_000, "scale_word"),
    "2–3 million": (23, 2_000_000, "scale_word"),
    "900,000 to 1.2 million": (90000012, 900_000, "scale_word"),
    "1,200 million": (1200, 1_200_000_000, "scale_word"),
    "1,200.5k": (12005, 1_200_500, "scale_word"),
    "12,34,567[3]": (12345673, 1_234_567, "footnote"),
    "(2023) 1,844": (20231844, 1844, "several_figures"),
    "1200.0": (12000, 1200, "decimal_places"),
    "1.5": (15, None, "ambiguous"),
    "1,2,3": (123, None, "ambiguous"),
    "2.5 myriad": (25, None, "ambiguous"),
    "1e6": (16, None, "ambiguous"),
    "۱۲۳۴": (None, 1234, "foreign_digits"),
    "१२३४": (None, 1234, "foreign_digits"),
    "𝟙𝟚": (None, 12, "foreign_digits"),
    "９２,８２１": (None, 92821, "foreign_digits"),
    "١٣٬٤٠٠": (None, 13400, "foreign_digits"),
    "1,844 (2023)": (18442023, 1844, "several_figures"),
    "1,844 2023": (18442023, 1844, "several_figures"),
    "2,400,000,000–2,640,000,000": (None, 2_400_000_000, "several_figures"),
}

CORRECTLY_PARSED_VALUES = [
    None,
    "",
    "n/a",
    "1,200",
    "14.762.590",
    "188\xa0745",
    "c. 43,682",
    "-80",
    "5[b]",
]
CORRECTLY_PARSED_VALUES += [
    "1'234'567",
    "1’234",
    "12,34,567",
    "(1,844)",
    "1\u202f234",
    "300 men",
    "1.234",
]


def test_repairs_only_misparsed_populations(spark):
    raw_rows = [
        (1, rank, "Ho", text, None, None, None, datetime(2024, 1, 1))
        for rank, text in enumerate([*MISPARSED_CASES, *CORRECTLY_PARSED_VALUES])
    ]
    expected = [
        (1, rank, text, *MISPARSED_CASES[text])
        for rank, text in enumerate(MISPARSED_CASES)
    ]
    assert_rows_equal(
        find_misparsed_populations(make_df(spark, raw_rows * 2, "scraped_rows")),
        expected,
    )


def test_most_realigned_records_have_valid_populations(spark, data_dir):
    records = rows_of(JOBS["realign_shifted_runs"](spark, data_dir))
    valid_records = [
        record for record in records if brute_force.parse_population(record[3])
    ]
    assert len(valid_records) > 0.9 * len(records) > 0
