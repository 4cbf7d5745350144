"""Check parsing of malformed HTML, custom layouts and moved columns. All pages are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from placetally.jobs import JOBS
from placetally.plans.extraction import extract_rows
from placetally.plans.headings import (
    parse_by_heading,
    extract_records_by_heading,
    get_unusable_pages,
)
from placetally.sources.files import materialize
from placetally.sources.html import Layout
from placetally.sources.markup import PageReader
from tests import brute_force
from tests.helpers import assert_rows_equal, make_df, rows_of
from tests.odd_tables import VALID_URL, make_list_page

LEAVES = [
    "a",
    " b\n",
    "\xa0",
    "1 < 2",
    "&lt;td&gt;",
    "&#91;",
    "<br>",
    "<!-- <td> -->",
    "<img a='>'>",
]

WRAPPERS = [
    "<span>{}</span>",
    "<SPAN style='display: none'>{}</SPAN>",
    '<b title="</td>">{}</b>',
    "<script>'</table>'</script>{}",
    "<table><tr><td>{}</td><td></td></tr></table>",
]

CELL_CONTENT = st.recursive(
    st.sampled_from(LEAVES),
    lambda inner: st.builds(
        str.format, st.sampled_from(WRAPPERS), st.lists(inner).map("".join)
    ),
)


def extract_texts(html: str, selector: str, *tag_names: str) -> list[str]:
    reader = PageReader()
    _, *descendants = reader.open(html, selector, tag_names)
    return [
        reader.text(element)
        for element in descendants
        if element.tag.name == tag_names[-1]
    ]


@given(st.lists(CELL_CONTENT, max_size=4))
def test_cell_text_matches_reference_parser(cells):
    html = (
        "<table><tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr></table>"
    )
    table = brute_force.find_closed_container(html, lambda node: node.tag == "table")
    assert extract_texts(html, "table", "tr", "td") == [
        cell.text() for cell in table.find_all("td")
    ]


@given(
    st.lists(
        st.sampled_from([*LEAVES, *WRAPPERS, *"<>/='\"", "<tr>", "</td>", "</table>"])
    )
)
def test_tag_soup_never_raises(fragments):
    reader = PageReader()
    for element in (
        reader.open(f"<table>{''.join(fragments)}</table>", "table", ["tr", "td"]) or []
    ):
        assert element.start <= element.end
        reader.text(element)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ("<tr><td>a<td>b<th>c<tr><td>d", ["a", "b", "d"]),
        ("<tr><td>a<i style=display:none>b</td><td>c</i>d</td></tr>", ["a", "cd"]),
        ("<tr style='display:none'><td>a</td></tr><tr><td>b</td></tr>", ["", "b"]),
        ("<tr><td>a<table></td></tr></table>b</td></tr>", ["ab"]),
        (
            "<tr><td>&<b></b>amp;</td><td>a<br style='display:none'>b</td></tr>",
            ["&amp;", "ab"],
        ),
        (
            f"<tr><td>1,234&#{'9' * 5000};5<td>&#{'0' * 5000}98;</tr>",
            ["1,234\ufffd5", "b"],
        ),
    ],
    ids=[
        "no end tags",
        "open hidden",
        "hidden row",
        "stray ends",
        "split entity",
        "bad entity",
    ],
)
def test_parses_malformed_html(rows, expected):
    assert extract_texts(f"<table>{rows}</table>", "table", "tr", "td") == expected


def test_extracts_rows_with_custom_layout(spark):
    items = "".join(
        f"<li>{'<b>x</b>' * num_cells}<b>{num_cells}</b>" for num_cells in (3, 0, 1, 2)
    )
    html = f"<ol><li><b>other list</b></ol><OL class='wide menu'>{items}</OL>"
    pages_df = make_df(spark, [(1, None, html), (2, None, None)], "pages")
    layout = Layout("ol.menu", "LI", "b", skip_rows=1, min_cells=2)
    assert_rows_equal(
        extract_rows(pages_df, "page_id", layout, max_rows=2), [(1, 2, 2, ["x", "1"])]
    )


def row(*cells: str, tag: str = "td") -> str:
    return (
        "<tr>"
        + "".join(c if c[0] == "<" else f"<{tag}>{c}</{tag}>" for c in cells)
        + "</tr>"
    )


def parse_tables_as_pages(spark, tables: list[str], max_records: int = 50):
    """Parse each table as a page snapshot, with IDs starting at 0 and every snapshot duplicated."""
    snapshots = [
        (
            snapshot_id,
            VALID_URL,
            datetime(2024, 1, 1),
            max_records,
            table and make_list_page(head=table),
        )
        for snapshot_id, table in enumerate(tables)
    ]
    return materialize(
        parse_by_heading(make_df(spark, snapshots * 2, "page_snapshots")), "test"
    )


def test_maps_fields_by_heading_regardless_of_column_position(spark):
    headings = ("Place", "Residents[a]", "Share of total", "As of", "Basis")
    cells = ("Ho", "1,200", "3%", "2022", "Tally")
    tables = [
        row(*headings, tag="th") + row("All lands", "9", "100%") + row(*cells),
        row("No.", *headings, tag="th") + row("1", *cells),
        row("No.", *headings, tag="th")
        + row("All lands", "9", "100%")
        + row("1", *cells),
        row(*reversed(headings), tag="th") + row(*reversed(cells)),
        row(*headings, tag="th") + row("<th>Ho</th>", *cells[1:]),
        row(
            "<th rowspan=2>Place</th>",
            "<th colspan=2>Population</th>",
            *headings[3:],
            tag="th",
        )
        + row("Number", "%", tag="th")
        + row(*cells),
    ]
    table_with_note = (
        row(*headings[:2], tag="th")
        + row("<td colspan=2>a note</td>")
        + row(*cells[:2]) * 2
    )
    unusable_tables = {
        row("Place", "Population density", tag="th")
        + row("Ho", "5"): "no_population_heading",
        row("Area", "Population", tag="th") + row("7", "5"): "no_place_heading",
        row("No.", *headings, tag="th") + row(*cells): "no_records",
        row(*headings, tag="th"): "no_records",
        row(*cells): "no_headings",
        " ": "no_headings",
        None: "no_table",
    }
    pages_df = parse_tables_as_pages(
        spark, [*tables, table_with_note, *unusable_tables], max_records=2
    )
    expected = [(snapshot_id, 1, *cells) for snapshot_id in range(len(tables))]
    expected.append((len(tables), 2, "Ho", "1,200", None, None, None))
    assert_rows_equal(extract_records_by_heading(pages_df), expected)
    assert_rows_equal(
        get_unusable_pages(pages_df),
        enumerate(unusable_tables.values(), len(tables) + 1),
    )


def test_selects_best_matching_heading_for_each_field(spark):
    tables = [
        {"Place": "Ho", "Population as of 2023": "1,200"},
        {"Place": "Ho", "Population (2023 year end)": "1,200"},
        {"Place": "Ho", "Population density": "35", "Population": "1,200"},
        {"Country code": "HO", "Country or area": "Ho", "Mid-year population": "1,200"},
        {"Name of district": "Ho", "Urban population": "7", "Population 2020": "1,200"},
        {
            "Place": "Ho",
            "Population (%)": "3%",
            "Population date": "2022",
            "2022 population": "1,200",
        },
        {
            "Place": "Ho",
            "Share of world population": "3%",
            "Number of inhabitants": "1,200",
        },
    ]
    pages_df = parse_tables_as_pages(
        spark, [row(*table, tag="th") + row(*table.values()) for table in tables]
    )
    records_df = extract_records_by_heading(pages_df).select(
        "snapshot_id", "country", "population"
    )
    assert_rows_equal(
        records_df, [(snapshot_id, "Ho", "1,200") for snapshot_id in range(len(tables))]
    )


def test_drops_leading_and_trailing_totals_without_false_positives(spark):
    basic_header = row("Place", "Population", tag="th")
    percent_header = row("Place", "Population", "%", tag="th")
    place_rows = row("Ho", "3") + row("Lu", "2")
    tables = {
        basic_header + row("All Saints", "5") + place_rows: ["All Saints", "Ho", "Lu"],
        percent_header + row("Ho", "5", "100%"): ["Ho"],
        percent_header + row("Ho", "5", "100%") + row("Total", "5", "100%"): ["Ho"],
        basic_header
        + place_rows
        + row("TOTAL[1]", "9")
        + row("<td colspan=2>a note</td>"): ["Ho", "Lu"],
        basic_header + place_rows + row("Whole realm", "5"): ["Ho", "Lu"],
        percent_header + row("Realm", "9", "100%") + row("Ho", "3", "33%"): ["Ho"],
    }
    records_df = extract_records_by_heading(
        parse_tables_as_pages(spark, list(tables))
    ).select("snapshot_id", "rank", "country")
    expected = [
        (n, *place)
        for n, names in enumerate(tables.values())
        for place in enumerate(names, 1)
    ]
    assert_rows_equal(records_df, expected)


def test_clamps_rowspan_and_colspan_to_table_bounds(spark):
    tables = [
        row(f"<th colspan={span}>List</th>")
        + row("Source", "Place", "Population", tag="th")
        + row(f"<td rowspan={span}>Tally</td>", "Ho", "3")
        + row("Lu", "2")
        for span in (3, 100_000, "9" * 5000)
    ]
    records_df = extract_records_by_heading(
        parse_tables_as_pages(spark, tables)
    ).select("country", "source")
    assert_rows_equal(records_df, [("Ho", "Tally"), ("Lu", "Tally")] * 3)


def test_heading_extraction_covers_superset_of_positional_extraction_pages(
    spark, data_dir
):
    def count_places_per_page(records: list[tuple]) -> Counter:
        return Counter(
            record[0] for record in records if brute_force.parse_population(record[3])
        )

    records = rows_of(JOBS["extract_by_header_names"](spark, data_dir))
    heading_counts = count_places_per_page(records)
    positional_counts = count_places_per_page(
        rows_of(JOBS["extract_table_rows"](spark, data_dir))
    )
    assert positional_counts.keys() < heading_counts.keys()
    assert positional_counts.total() < heading_counts.total()
    for _, _, country, population, *_ in records:
        assert not country[:1].isdigit() and "%" not in population
