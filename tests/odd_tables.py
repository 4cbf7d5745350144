"""Small input tables of edge-case rows. All names, URLs and figures are synthetic test data."""

import math
import random
from datetime import datetime, timedelta

MAX_LONG = 2**63 - 1

VALID_URL = "https://en.gazetteer.example/list"

URLS = [
    VALID_URL,
    "https://gazetteer.example?x=/y",
    "https://guest@EN.GAZETTEER.EXAMPLE:443/list",
    "https://gazetteer.example.mirror.test/",
    "https://a@gazetteer.example@other.test:8/",
    "https://other.test/gazetteer.example",
    "https://no such host/",
    "https://",
    "http://gazetteer.example/",
    " https://gazetteer.example/",
    "",
]

CONTINENTS = {
    "Alzhur": "Asia",
    "Bizhur": "Asia",
    "Cokwem": "Africa",
    "Dukwem": "Africa",
    "Eñarq": "Americas",
    "Fodorn": "Europe",
    " gioahe ": "Oceania",
    "Ho": "Europe",
    "Unused": "Asia",
    "Zukwem": "Africa",
}

CLEAN_NAMES = [*CONTINENTS][:8] + [
    None,
    "",
    " ",
    "ALZHUR",
    "En\u0303arq",
    "Bizur",
    "Gioahe",
    "O",
    "Town",
    "Ward",
    "Loop A",
    "Tail",
    "Self",
    'The "Isles", north',
    "Two\nlines",
    "島嶼𠮷",
    "x" * 3000,
]

NAMES = [
    *CLEAN_NAMES,
    "Alzhur[a]",
    "\xa0Cokwem\u2009(north)[b]",
    "[x]Fodorn",
    "Bizhur\u200b",
]

POPULATIONS = [
    None,
    "",
    "n/a",
    "0",
    "000",
    "7",
    "7",
    "1,005,000",
    "2,675,000",
    "125,000",
    "10,000,000",
    "10,000,001",
    "50,000,000",
    "500,000,001",
    "7,654[3]",
    "no data[9]",
    "1[a[2]3[4",
    "2.5 million",
    "-80",
    "١٢٣",
    "1\xa0234",
    str(MAX_LONG),
    str(MAX_LONG - 1),
    str(MAX_LONG + 1),
    "0" * 30 + "12",
]

PERCENTAGES = [
    None,
    "",
    "—",
    "nan",
    "NaN%",
    "<0.1%",
    "1,2",
    "0x1F",
    "1_000",
    "1d",
    "17.2%",
    " 3\xa0% ",
    "+4",
    "6.",
    ".5%%",
    "2.1e-03",
    "-1.25",
    "0.1\n",
    "٣",
]

DATES = [
    None,
    "",
    "5 Oct 2022",
    "05 Oct 2022",
    "1 Jan 2020",
    "29 Feb 2024",
    "29 Feb 2023",
    "0 Jan 2021",
    "1 JUN 2022",
    "1 June 2022",
    "2022",
    "1 Jan 2021[2]",
    "1 Jan 2021\n",
    "31 Dec 2099",
]

SOURCES = [
    None,
    "",
    " padded ",
    "Tally[4]",
    "Tally (new)",
    'a "quote", a \\ and \\"',
    "one\r\ntwo\rthree",
    "#1",
    "nul\0in, text",
    "\ufeffmark",
    "N/A",
]

FORMAT_LISTS = [
    None,
    [],
    ["csv"],
    ["parquet", "json", "parquet"],
    ["excel", "json"],
    ["csv", "xml", "json"],
    ["CSV", "csv"],
    ["json", None, "csv"],
]

COUNTS = [
    None,
    0,
    -1,
    -MAX_LONG - 1,
    1,
    7,
    7,
    7,
    125_000,
    1_005_000,
    2_675_000,
    10_000_000,
    10_000_001,
    50_000_000,
    100_000_000,
    500_000_000,
    500_000_001,
    2**53 + 1,
    MAX_LONG,
    MAX_LONG,
]

SHARES = [None, math.nan, 0.0, -2.0, 1e-12, 0.05, 0.25, 1.5, 17.2, 172.0]

PARENT_EDGES = [
    ("Town", "Ward"),
    ("Ward", "Alzhur"),
    ("Alzhur", "Realm"),
    ("Orphan", None),
    ("Lost", "Nowhere"),
    ("Self", "Self"),
    ("Loop A", "Loop B"),
    ("Loop B", "Loop C"),
    ("Loop C", "Loop A"),
    ("Tail", "Loop B"),
    ("Cokwem", "Ring"),
    ("Ring", "Cokwem"),
    ("O", "Step 0"),
    ("", "Ho"),
    *((f"Step {n}", f"Step {n + 1}") for n in range(20)),
    ("Step 20", "Dukwem"),
    *((f"Hamlet {n}", "Town") for n in range(20)),
]

HEADER_ROWS_HTML = (
    "<tr><th>Place</th><th>Residents</th></tr><tr><td>All lands</td></tr>"
)


def make_html_row(*cells: str) -> str:
    padded = (*cells, *[""] * (6 - len(cells)))
    return "<tr>" + "".join(f"<td>{cell}</td>" for cell in padded) + "</tr>"


def make_list_page(
    *rows: str, head: str = HEADER_ROWS_HTML, before: str = "", after: str = ""
) -> str:
    return f'<p>{before}</p><table class="wikitable sortable">{head}{"".join(rows)}</table>{after}'


_SIMPLE_ROWS = [
    make_html_row("Alzhur[a]", "1,200", "1.5%"),
    make_html_row("Ho", "n/a"),
    make_html_row("Town", "1,200", "2%"),
]
_DECOY_PAGE = make_list_page(make_html_row("Decoy", "1"))

HTML_PAGES = [
    None,
    "",
    "no markup < at all",
    make_list_page(),
    make_list_page(head=""),
    make_list_page(*_SIMPLE_ROWS),
    make_list_page(*_SIMPLE_ROWS).upper().replace("WIKITABLE", "wikitable"),
    make_list_page(*_SIMPLE_ROWS)[:-3],
    make_list_page(*_SIMPLE_ROWS).removesuffix("</table>") + _DECOY_PAGE,
    make_list_page(
        *_SIMPLE_ROWS,
        before=f"<!-- {_DECOY_PAGE} --><script>let t = '{_DECOY_PAGE}';</script>",
        after=_DECOY_PAGE,
    ),
    make_list_page(
        *_SIMPLE_ROWS,
        before=_DECOY_PAGE.replace("wikitable", "wikitable-legend WIKITABLE"),
    ),
    make_list_page(
        *_SIMPLE_ROWS,
        before="<i title='<table class=\"wikitable\">' data-class=wikitable>x</i>",
    ),
    f"<div id=a title='a > b' class='wide\nwikitable'>"
    f"<div><table>{HEADER_ROWS_HTML}{_SIMPLE_ROWS[0]}</table></div></div>",
    make_list_page(
        _SIMPLE_ROWS[0],
        "<tr></tr>",
        '<tr><td colspan="6"><i>a note</i></td></tr>',
        _SIMPLE_ROWS[2],
    ),
    make_list_page(
        make_html_row(
            "Outer", "5", "", "", f"a<table>{make_html_row('Inner', '6')}</table>b"
        ),
        *_SIMPLE_ROWS,
    ),
    make_list_page(
        '<tr><th scope="row">Ho</th><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td></tr>'
    ),
    make_list_page(
        *_SIMPLE_ROWS,
        head="<tr><th></th><th>Share of<br>total</th><th></th></tr><tr></tr>",
    ),
    make_list_page(*_SIMPLE_ROWS, head="<tr>" + "<th>a</th>" * 9 + "</tr><tr></tr>"),
    make_list_page(
        make_html_row(
            '<img src="f.png">&nbsp;A &amp;amp; B&#91;c&#x5D; &lt;td&gt; &notin; AT&T',
            '<span style="color:red; DISPLAY : none"><span>00</span>9</span>1<!-- 2 </td> -->3',
            "<style>td{width:5%}</style> 4\u2009<BR/>\n% <img style='display:none'>",
            '<b title="display:none <td>">1 < 2</b><script>"</td>"</script>',
            "x" * 200_000,
        ),
        make_html_row("Huge", str(MAX_LONG), "inf"),
        make_html_row("Beyond", str(MAX_LONG + 1), "1"),
        make_html_row("Zero", "0", "1"),
    ),
]

NAVIGATION_HTML = [
    None,
    "<p>none</p>",
    "<nav><li><a>unclosed</a></li>",
    "<!-- <nav></nav> --><NAV><ul><li>no link</li>"
    "<LI><A href='>'>a&amp;<br>b</A><a>c</a></LI></ul></NAV>",
    "<nav><ul><li><a>top</a><ul><li><a>sub</a></li>"
    "<li><a></a></li></ul></li></ul></nav><nav></nav>",
]

_CSV_HEADER = "country_clean,population_numeric,percentage_numeric"

UPLOADS = [
    (
        "a.v1/x.csv",
        f"\ufeff{_CSV_HEADER}\r\nAlzhur,1200.0,1.5\r\n\r\n Ho , +7 , 2e1 \r\nTown,-3,NaN",
    ),
    (
        "x.csv",
        f'\n\n{_CSV_HEADER}\n"A, ""b""\n\nc",1,inf\nshort\ntoo,1,2,many\n"",,\n,"7","1"\n \n',
    ),
    (
        "x.csv",
        'continent,"percentage_numeric",population_numeric,country_clean\n,1,2,Ho\nX,1,2,Ho\n',
    ),
    (
        "x.csv",
        f'{_CSV_HEADER}\nin"side,1,1\n"closed"after,2,2\nbig,{MAX_LONG + 1},1%\n"open,3,3\nrest,4,4\n',
    ),
    ("x.csv", f'{_CSV_HEADER},country_clean\nfirst,1.5,1,second\nx,"1,200",1,\n'),
    ("x.csv", _CSV_HEADER),
    ("x.csv", _CSV_HEADER.replace(",", ";") + "\na;1;2"),
    ("x.csv", "country_clean, population_numeric,Percentage_Numeric\na,1,2"),
    ("x.csv", "country_clean,population_numeric\na,1"),
    ("x.csv", "\ufeff\r\n\n"),
    ("x.csv", ""),
    ("x.csv", None),
    *(
        (path, f"{_CSV_HEADER}\na,1,2")
        for path in ("x.CSV", "x.csv.bak", "a.csv/x", "x.json")
    ),
    *((path, None) for path in ("x.xlsx", "x.xls", "x.parquet")),
]


def build_input_tables() -> dict[str, list[tuple]]:
    """Build all input tables, skewed so that a third of the runs, rows and requests share one key."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        # Use a few timestamps on both sides of the jobs' cutoffs; one falls in Auckland's DST gap.
        days = rng.choice([0, 0, 1, 40, 400, 401, 500])
        return datetime(2023, 9, 24, 2, 30) + timedelta(days=days)

    def sample_skewed_key(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    runs = [
        (
            run_id,
            sample_skewed_key(VALID_URL, URLS),
            random_timestamp(),
            50,
            FORMAT_LISTS[run_id % 8],
            rng.choice(SHARES),
        )
        for run_id in range(1, 41)
    ]
    rows_per_run = {
        2: 250,
        99: 5,
        **{run_id: rng.choice([1, 4, 25]) for run_id in range(3, 36)},
    }
    column_values = (NAMES, POPULATIONS, PERCENTAGES, DATES, SOURCES)
    rows = [
        (run_id, rank * 3, *map(rng.choice, column_values), random_timestamp())
        for run_id, row_count in rows_per_run.items()
        for rank in range(1, row_count + 1)
    ]
    rows += [(36, 1, "Alzhur", "none", None, None, None, datetime(2025, 6, 1))]
    misaligned_rows = [
        ("1", "Ho[2]", "1,200", "3%", "2022"),
        ("2", " Town", "7", None, ""),
        (None,) * 5,
    ]
    rows += [
        (37, rank, *cells, datetime(2025, 6, 1))
        for rank, cells in enumerate(misaligned_rows, 1)
    ] * 2
    rows += rng.sample(rows, 30) + [rows[5]] * 40
    rng.shuffle(rows)

    figures = [
        (
            n * 1000,
            sample_skewed_key(1, range(2, 14)),
            *map(rng.choice, (CLEAN_NAMES, COUNTS, SHARES)),
        )
        for n in range(-20, 380)
    ]
    figures += [
        (1, 20, None, None, None),
        (2, 21, "Ho", 5, 2.5),
        (3, 22, "Ho", -1000, None),
    ]
    rng.shuffle(figures)

    continent_filters = [
        None,
        "all",
        "All",
        "Asia",
        "asia",
        "Other",
        "Oceania",
        "Europe",
    ]
    requests = [
        (
            request_id,
            sample_skewed_key(1, [2, 3, 20, 77]),
            random_timestamp(),
            top_n,
            rng.choice(continent_filters),
            "bar",
        )
        for request_id, top_n in enumerate(
            [None, -5, 0, 1, 5, 7, 50, 51, 2**31 - 1] * 6
        )
    ]
    snapshots = [
        (snapshot_id, VALID_URL, random_timestamp(), limit, html)
        for snapshot_id, (html, limit) in enumerate(
            (page, n) for page in HTML_PAGES for n in (50, 2, 0, -1)
        )
    ]
    snapshots += [
        (500 + n, url, random_timestamp(), 50, HTML_PAGES[5])
        for n, url in enumerate(URLS)
    ]
    uploads = [
        (file_id, path, random_timestamp(), 1, content)
        for file_id, (path, content) in enumerate(UPLOADS)
    ]
    return {
        "scrape_runs": runs,
        "scraped_rows": rows,
        "continent_lookup": list(CONTINENTS.items()),
        "place_parents": PARENT_EDGES,
        "place_figures": figures,
        "dashboard_requests": requests + requests[:9],
        "page_snapshots": snapshots + snapshots[20:26],
        "pages": [
            (n, None, html)
            for n, html in enumerate(NAVIGATION_HTML + NAVIGATION_HTML[-1:])
        ],
        "upload_files": [
            *uploads,
            (99, "gone.csv", random_timestamp(), None, _CSV_HEADER),
        ],
    }
