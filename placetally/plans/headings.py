"""Heading-based extraction for list tables whose column order has changed.

Every heading is scored against every field. Each column is classified as its highest-scoring
field, and each field is read from its highest-scoring column.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    exists,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from placetally.functions.numbers import parse_real_number
from placetally.functions.text import (
    before_remarks,
    strip_footnotes,
    strip_percent_signs,
)
from placetally.functions.urls import ACCEPTED, AllowList
from placetally.plans.extraction import LIST_LAYOUT
from placetally.plans.records import head_count
from placetally.schemas import RAW_FIELDS
from placetally.sources.html import parse_table_grid

# Keywords that identify each field in a lowercased heading. Ties go to the earlier field.
HEADING_PATTERNS = {
    "percentage": "%|share|percent|percentage|porcentaje",
    "population": "population|residents|inhabitants|head ?count|población|habitantes",
    "date": "date|as of|year|updated|fecha",
    "source": "sources?|basis|fuente",
    "country": "place|country|location|territory|district|settlement|name|país|lugar",
}

# Keywords that mark a heading as unrelated, as in "population density" or "country code".
EXCLUDED_HEADING_PATTERN = (
    "density|densidad|growth|change|increase|rank|ranking|rate|ratio|code|per (km|sq)"
)

# Labels that identify a total row.
TOTAL_LABELS = (
    "all",
    "all countries",
    "all lands",
    "all places",
    "grand total",
    "mundo",
    "overall",
    "sum",
    "total",
    "totals",
    "world",
    "world total",
)

# Matches the qualifier that follows a heading's subject, as in "population as of 2023".
_QUALIFIER_PATTERN = (
    r"(?s)(?<=.)(\s(as of|of|in|at|on|by|from|or|de|del|en)\s|[(,\d]).*"
)

# With fewer other rows than this, the first row could equal their sum by coincidence.
_MIN_FIRST_ROW_TOTAL_PARTS = 3


def parse_by_heading(
    snapshots: DataFrame,
    allow_list: AllowList = AllowList(),
    patterns: Mapping[str, str] = HEADING_PATTERNS,
) -> DataFrame:
    """Return one row per fetch with its raw ``records``, and a failure ``reason`` if it has none.

    Headings are the table's leading rows without a ``td``. The remaining rows are ranked up to
    ``max_records``, excluding a leading or trailing total row. Full-width notes are skipped and
    leave a rank gap, as do rows with fewer cells than the headings, since the missing cell cannot
    be identified. A field without a heading is null; place and population headings are required.
    """
    grid = parse_table_grid(
        when(allow_list.accepts("url"), col("html")), LIST_LAYOUT.container
    )
    first_body_row = array_position(array_append("grid.is_heading", False), False).cast(
        "int"
    )
    tables = (
        snapshots.select(
            "snapshot_id",
            "max_records",
            allow_list.verdict("url").alias("verdict"),
            grid.alias("grid"),
        )
        .dropDuplicates(["snapshot_id"])
        .withColumn("heading_rows", first_body_row - 1)
        .withColumn("body", F.slice("grid", col("heading_rows") + 1, size("grid")))
        .withColumn("meanings", _classify_columns(patterns))
        .withColumns({name: _find_best_column(name) for name in RAW_FIELDS})
        .withColumn("records", _build_records())
    )
    reason = (
        when(col("verdict") != ACCEPTED, col("verdict"))
        .when(col("grid").isNull(), "no_table")
        .when(col("heading_rows") == 0, "no_headings")
        .when(col("country").isNull(), "no_place_heading")
        .when(col("population").isNull(), "no_population_heading")
        .when(size("records") == 0, "no_records")
    )
    return tables.select("snapshot_id", "records", reason.alias("reason"))


def extract_records_by_heading(pages: DataFrame) -> DataFrame:
    """Explode the output of ``parse_by_heading`` into raw records."""
    return pages.select("snapshot_id", inline("records"))


def get_unusable_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(col("reason").isNotNull()).select("snapshot_id", "reason")


def _classify_heading(heading: Column, patterns: Mapping[str, str]) -> Column:
    """Return a heading's best-matching ``field`` and its ``score``, or null if nothing matches."""
    text = lower(strip_footnotes(heading))
    subject = trim(regexp_replace(text, _QUALIFIER_PATTERN, ""))

    def match_field(target: Column, pattern: str, field: str, score: int) -> Column:
        classification = struct(lit(field).alias("field"), lit(score).alias("score"))
        return when(
            target.rlike(rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"), classification
        )

    # Match priority: whole subject, end of subject, anywhere in subject, anywhere in heading.
    tiers = [(subject, "^(?:{})$"), (subject, "(?:{})$"), (subject, "{}"), (text, "{}")]
    return coalesce(
        match_field(text, EXCLUDED_HEADING_PATTERN, "other", 0),
        match_field(text, "%", "percentage", len(tiers)),
        *(
            match_field(target, template.format(pattern), field, len(tiers) - tier)
            for tier, (target, template) in enumerate(tiers)
            for field, pattern in patterns.items()
        ),
    )


def _classify_columns(patterns: Mapping[str, str]) -> Column:
    """Classify each column by its heading. With multiple heading rows, use the last match."""

    def merge_heading_row(acc: Column, row: Column) -> Column:
        return zip_with(
            acc,
            row["cells"],
            lambda previous, text: coalesce(
                _classify_heading(text, patterns), previous
            ),
        )

    initial = array().cast("array<struct<field:string,score:int>>")
    return aggregate(
        F.slice("grid", 1, col("heading_rows")), initial, merge_heading_row
    )


def _find_best_column(field: str) -> Column:
    """Return the index of the leftmost top-scoring column for ``field``, or null if none match."""
    scores = transform(
        "meanings", lambda match: when(match["field"] == field, match["score"])
    )
    return array_position(scores, array_max(scores)).cast("int") - 1


def _build_records() -> Column:
    def build_record(row: Column, index: Column) -> Column:
        fields = (_get_cell(row, name).alias(name) for name in RAW_FIELDS)
        return when(
            _is_record(row), struct((index + 1).cast("bigint").alias("rank"), *fields)
        )

    last_index = array_max(
        transform("body", lambda row, index: when(_is_record(row), index))
    )
    start = _is_total_row(lit(0), _MIN_FIRST_ROW_TOTAL_PARTS).cast("int")
    stop = last_index + 1 - _is_total_row(last_index, fewest_parts=2).cast("int")
    length = greatest(least("max_records", stop - start), lit(0))
    return array_compact(transform(F.slice("body", start + 1, length), build_record))


def _get_cell(row: Column, field: str) -> Column:
    return get(row["cells"], col(field))


def _is_record(row: Column) -> Column:
    return (
        ~row["is_heading"]
        & (size(row["cells"]) >= size("meanings"))
        & (_get_cell(row, "country") != _get_cell(row, "population"))
    )


def _is_total_row(index: Column, fewest_parts: int) -> Column:
    """Check whether a body row is a total row, based on its label, percentage or population.

    A total's label may be in the first column even if place names are not.
    """

    def parse_share(row: Column) -> Column:
        return parse_real_number(strip_percent_signs(_get_cell(row, "percentage")))

    def parse_population(row: Column) -> Column:
        return head_count(strip_footnotes(_get_cell(row, "population"))).cast("double")

    candidate = get("body", index)
    records = F.filter("body", _is_record)
    labels = array(get(candidate["cells"], 0), _get_cell(candidate, "country"))
    has_total_label = exists(
        labels, lambda label: lower(before_remarks(label)).isin(*TOTAL_LABELS)
    )
    populations = array_compact(transform(records, parse_population))
    total = aggregate(populations, lit(0.0), lambda acc, x: acc + x)
    is_sum = (
        (size(records) > fewest_parts)
        & (parse_population(candidate) > 0)
        & (2 * parse_population(candidate) == total)
    )
    has_partial_shares = exists(records, lambda row: parse_share(row).between(1, 99))
    has_total_value = when(parse_share(candidate).isNull(), is_sum).when(
        parse_share(candidate) == 100, has_partial_shares
    )
    return coalesce(has_total_label | has_total_value, lit(False))
