"""Check jobs with no SQL equivalent against Python references or their documented error bounds."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from placetally.jobs import JOBS
from tests import brute_force
from tests.helpers import assert_rows_equal, read_input_rows, read_json_record, rows_of


@cache
def pages_in(data_dir):
    return brute_force.build_pages(read_input_rows(data_dir, "page_snapshots"))


def load_continent_lookup(data_dir):
    return dict(read_input_rows(data_dir, "continent_lookup"))


def load_scraped_names(data_dir):
    rows = read_input_rows(data_dir, "scraped_rows")
    cleaned = ((brute_force.clean_place_name(row[2]), row[7]) for row in rows)
    return [(name, scraped_at) for name, scraped_at in cleaned if name]


def test_navigation_entries_match_reference(spark, any_dir):
    expected = brute_force.navigation_entries(read_input_rows(any_dir, "pages"))
    assert_rows_equal(JOBS["extract_with_selectors"](spark, any_dir), expected)


def test_upload_parsing_matches_csv_module(spark, any_dir):
    files = read_input_rows(any_dir, "upload_files")
    expected = brute_force.uploaded_figures(files, load_continent_lookup(any_dir))
    assert_rows_equal(JOBS["dashboard_load_files"](spark, any_dir), expected)


def test_lookup_suggestions_match_reference(spark, any_dir):
    names = [row[2] for row in read_input_rows(any_dir, "place_figures")]
    expected = brute_force.suggest_entries(names, load_continent_lookup(any_dir))
    assert_rows_equal(JOBS["suggest_lookup_matches"](spark, any_dir), expected)


def test_natural_size_breaks_match_reference(spark, any_dir):
    populations = [row[3] for row in read_input_rows(any_dir, "place_figures")]
    assert_rows_equal(
        JOBS["natural_size_breaks"](spark, any_dir),
        brute_force.cluster_populations(populations),
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, any_dir):
    continents = load_continent_lookup(any_dir)
    groups = defaultdict(list)
    for _, _, name, population, _ in read_input_rows(any_dir, "place_figures"):
        if population and population > 0:
            groups["all"].append(population)
            groups[continents.get(name, "Other")].append(population)
    result = rows_of(JOBS["approx_summary_statistics"](spark, any_dir))
    assert sorted(row[0] for row in result) == sorted(groups)
    for continent, n, minimum, *quartiles, maximum in result:
        values = sorted(groups[continent])
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((quantile - 0.001) * n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    records_by_period = defaultdict(list)
    for name, scraped_at in load_scraped_names(any_dir):
        for period in (f"{scraped_at:%Y-%m}", f"{scraped_at:%Y}", "all"):
            records_by_period[period].append((name, scraped_at))
    result = rows_of(JOBS["approx_distinct_places"](spark, any_dir))
    assert sorted(row[0] for row in result) == sorted(records_by_period)
    for period, estimate, last_scraped_at in result:
        names, timestamps = zip(*records_by_period[period])
        assert estimate == pytest.approx(len(set(names)), rel=0.05, abs=2)
        assert last_scraped_at == max(timestamps)


def test_finds_all_frequent_names_within_count_error_bound(spark, any_dir):
    continents = load_continent_lookup(any_dir)
    counts = Counter(
        name for name, _ in load_scraped_names(any_dir) if name not in continents
    )
    total = counts.total()
    result = rows_of(JOBS["approx_frequent_unmapped_names"](spark, any_dir))
    frequent_names = {name for name, count in counts.items() if count > total / 1000}
    assert frequent_names <= {row[0] for row in result}
    for name, estimate, unmapped_count in result:
        assert unmapped_count == total
        assert counts[name] >= total / 2000 >= abs(estimate - counts[name])


def test_predicts_a_training_label_for_every_holdout_and_unmapped_name(spark, any_dir):
    continents = load_continent_lookup(any_dir)
    holdout = sorted(continents)[4::5]
    training_labels = {
        continent for name, continent in continents.items() if name not in holdout
    }
    unmapped = {row[2] for row in read_input_rows(any_dir, "place_figures")} - {
        None,
        "",
        *continents,
    }
    result = rows_of(JOBS["predict_continent"](spark, any_dir))
    assert_rows_equal(
        [row[:3] for row in result],
        [(name, "holdout", continents[name]) for name in holdout]
        + [(name, "unmapped", None) for name in unmapped],
    )
    assert {row[3] for row in result} <= training_labels
    assert len(
        {(name.lower(), prediction) for name, _, _, prediction in result}
    ) == len({row[0].lower() for row in result})


def test_spelling_model_matches_or_beats_suffix_baseline(spark, data_dir, tmp_path):
    continents = load_continent_lookup(data_dir)
    holdout = sorted(continents)[4::5]
    votes = defaultdict(Counter)
    for name in sorted(continents.keys() - set(holdout), key=continents.get):
        votes[name[-2:]][continents[name]] += 1
        votes[None][continents[name]] += 1
    baseline_labels = {
        name: (votes[name[-2:]] or votes[None]).most_common(1)[0][0] for name in holdout
    }
    baseline_accuracy = sum(
        baseline_labels[name] == continents[name] for name in holdout
    ) / len(holdout)

    result = rows_of(JOBS["predict_continent"](spark, data_dir, tmp_path))
    accuracy = sum(label == prediction for _, _, label, prediction in result) / len(
        holdout
    )
    assert accuracy >= baseline_accuracy
    assert read_json_record(tmp_path / "holdout_accuracy") == {
        "held_out": len(holdout),
        "accuracy": pytest.approx(accuracy),
    }
