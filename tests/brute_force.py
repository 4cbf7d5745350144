"""Naive reference implementations of the jobs SQL cannot express, using only the standard library."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

REQUIRED_COLUMNS = ("country_clean", "population_numeric", "percentage_numeric")


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)
    closed: bool = False
    hidden: bool = False

    def walk(self) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def find_all(self, tag: str) -> list["Node"]:
        return [node for node in self.walk() if node.tag == tag]

    def text(self) -> str:
        return " ".join(self._shown().split())

    def _shown(self) -> str:
        if self.tag in ("script", "style") or self.hidden:
            return ""
        if self.tag == "br":
            return " "
        return "".join(c if isinstance(c, str) else c._shown() for c in self.children)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("document", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(reversed(attrs)))
        style = (node.attributes.get("style") or "").replace(" ", "").lower()
        node.hidden = self.open[-1].hidden or "display:none" in style
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while (node := self.open.pop()).tag != tag:
                pass
            node.closed = True

    def handle_data(self, data):
        self.open[-1].children.append(data)


def find_closed_container(html: str | None, predicate) -> Node | None:
    builder = _TreeBuilder()
    builder.feed(html or "")
    container = next(filter(predicate, builder.open[0].walk()), None)
    return container if container and container.closed else None


def get_url_rejection_reason(url: str) -> str | None:
    if not url.startswith("https://"):
        return "not_https"
    return (
        None
        if "gazetteer.example" in re.split("[/?#]", url[8:])[0]
        else "domain_not_allowed"
    )


def parse_population(text: str | None) -> int | None:
    digits = "".join(character for character in text or "" if character in "0123456789")
    return int(digits) if digits and 0 < int(digits) < 2**63 else None


def clean_place_name(text: str | None) -> str | None:
    return text and re.split(r"[\[(]", text)[0].strip()


def parse_float(text: str) -> float | None:
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value
        if text.strip().isascii() and "_" not in text and not math.isnan(value)
        else None
    )


class Page:
    def __init__(self, snapshot_id, url, fetched_at, max_records, html):
        self.id = snapshot_id
        self.url = url
        self.fetched_at = fetched_at
        self.table = None
        if not get_url_rejection_reason(url):
            self.table = find_closed_container(
                html,
                lambda node: "wikitable"
                in (node.attributes.get("class") or "").split(),
            )
        rows = (
            self.table.find_all("tr")[2 : 2 + max(max_records, 0)] if self.table else []
        )
        self.rows = list(
            enumerate(([c.text() for c in row.find_all("td")] for row in rows), 1)
        )
        self.records = [
            (rank, cells[:5]) for rank, cells in self.rows if len(cells) >= 6
        ]
        self.valid = [
            (rank, cells) for rank, cells in self.records if parse_population(cells[1])
        ]


def build_pages(snapshots: list[tuple]) -> list[Page]:
    return [Page(*snapshot) for snapshot in set(snapshots)]


def raw_records(pages: list[Page]) -> list[tuple]:
    return [(page.id, rank, *cells) for page in pages for rank, cells in page.records]


def short_rows(pages: list[Page]) -> list[tuple]:
    return [
        (page.id, rank, len(cells), cells[0] if cells else None)
        for page in pages
        for rank, cells in page.rows
        if len(cells) < 6
    ]


def header_cells(pages: list[Page]) -> list[tuple]:
    return [
        (page.id, position, header.text())
        for page in pages
        if page.table
        for position, header in enumerate(page.table.find_all("th")[:7], 1)
    ]


def header_changes(pages: list[Page]) -> list[tuple]:
    changes, previous_by_url = [], {}
    for page in sorted(
        (p for p in pages if p.table), key=lambda p: (p.fetched_at, p.id)
    ):
        header_rows = page.table.find_all("tr")[:1]
        headers = "|".join(
            cell.text() for row in header_rows for cell in row.find_all("th")
        )
        if page.url in previous_by_url and previous_by_url[page.url][1] != headers:
            changes.append((page.id, page.url, *previous_by_url[page.url], headers))
        previous_by_url[page.url] = (page.id, headers)
    return changes


def page_results(pages: list[Page]) -> list[tuple]:
    results = []
    for page in pages:
        error = get_url_rejection_reason(page.url) or (
            "no_table" if not page.table else None if page.records else "no_records"
        )
        total_count = len(page.records)
        valid_count = len(page.valid)
        results.append(
            (
                page.id,
                error is None,
                error,
                total_count,
                valid_count,
                total_count - valid_count,
            )
        )
    return results


def ranked_tables(pages: list[Page]) -> list[tuple]:
    rows = []
    for page in pages:
        populations = [parse_population(cells[1]) for _, cells in page.valid]
        distinct_populations = sorted(set(populations), reverse=True)
        for index, ((rank, cells), population) in enumerate(
            zip(page.valid, populations)
        ):
            gap = float(abs(population - populations[index - 1])) if index else None
            dense_rank = distinct_populations.index(population) + 1.0
            rows.append(
                (page.id, rank, clean_place_name(cells[0]), population, dense_rank, gap)
            )
    return rows


def running_percentages(pages: list[Page]) -> list[tuple]:
    rows = []
    for page in pages:
        total = 0.0
        for rank, cells in page.valid:
            percentage = parse_float(cells[2].replace("%", ""))
            total += percentage or 0.0
            cumulative_percentage = None if percentage is None else total
            rows.append(
                (
                    page.id,
                    rank,
                    parse_population(cells[1]),
                    percentage,
                    cumulative_percentage,
                )
            )
    return rows


def navigation_entries(pages: list[tuple]) -> list[tuple]:
    entries = []
    for page_id, _, html in pages:
        navigation = find_closed_container(html, lambda node: node.tag == "nav")
        for rank, item in enumerate(navigation.find_all("li") if navigation else [], 1):
            if links := item.find_all("a"):
                entries.append((page_id, rank, len(links), links[0].text()))
    return entries


def uploaded_figures(files: list[tuple], continents: dict[str, str]) -> list[tuple]:
    figures = []
    for file_id, path, _, size, content in files:
        if size is None or not path.endswith(".csv") or content is None:
            continue
        lines = io.StringIO(content.removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        if not set(REQUIRED_COLUMNS) <= set(header):
            continue
        parsed_rows = []
        for row_number, record in enumerate(records, 1):
            if len(record) <= len(header):
                padded = record + [""] * (len(header) - len(record))
                values = dict(reversed(list(zip(header, padded))))
                name, raw_population, raw_percentage = (
                    values[column] for column in REQUIRED_COLUMNS
                )
                int_match = re.fullmatch(
                    r"([+-]?[0-9]+)(\.0+)?", raw_population.strip()
                )
                population = (
                    int(int_match[1])
                    if int_match and -(2**63) <= int(int_match[1]) < 2**63
                    else None
                )
                continent = values.get("continent", continents.get(name, "Other"))
                parsed_rows.append(
                    (
                        row_number,
                        name or None,
                        population,
                        parse_float(raw_percentage),
                        continent or None,
                    )
                )
        parsed_rows.sort(key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))
        figures += [
            (file_id, row[0], position, *row[1:])
            for position, row in enumerate(parsed_rows, 1)
        ]
    return figures


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def suggest_entries(names: list[str | None], continents: dict[str, str]) -> list[tuple]:
    entries = [
        (country.strip().lower(), country) for country in continents if country.strip()
    ]
    suggestions = []
    for name, record_count in Counter(names).items():
        if (
            name is None
            or name in continents
            or not (normalized_name := name.strip().lower())
        ):
            continue
        candidates = [
            (edit_distance(normalized_name, entry), country)
            for entry, country in entries
            if abs(len(entry) - len(normalized_name)) <= 2
            and len(set(normalized_name) - set(entry)) <= 2
        ]
        distance, country = min(candidates, default=(3, None))
        if distance <= 2:
            suggestions.append(
                (name, country, continents[country], distance, record_count)
            )
    return suggestions


def cluster_populations(populations: list[int | None]) -> list[tuple]:
    centroids = [2.0, 3.5, 5.0, 6.5, 8.0]
    for _ in range(20):
        clusters = defaultdict(list)
        for population in (value for value in populations if value and value > 0):
            log_population = math.log10(population)
            clusters[
                min(range(5), key=lambda index: abs(log_population - centroids[index]))
            ].append(population)
        for index, members in clusters.items():
            centroids[index] = math.fsum(map(math.log10, members)) / len(members)
    return [
        (
            index + 1,
            centroid,
            len(members),
            min(members, default=None),
            max(members, default=None),
        )
        for index, centroid in enumerate(centroids)
        for members in [clusters[index]]
    ]
