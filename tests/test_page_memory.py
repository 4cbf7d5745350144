"""Check a Python worker's peak memory usage when parsing HTML. All pages are synthetic."""

import tracemalloc
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from placetally.sources import html
from tests.odd_tables import make_list_page, make_html_row

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_peak_python_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    monkeypatch.setattr(html.F, "arrow_udf", mock_arrow_udf := MagicMock())
    html.parse_table_rows("html", html.Layout(".wikitable", skip_rows=2))
    scan_pages = mock_arrow_udf.call_args.args[0]

    def measure_peak_memory(num_pages: int) -> int:
        names = [f"Town {i}" for i in range(num_pages)]
        pages = pa.array(
            [
                None,
                *(
                    make_list_page(make_html_row(n, "1"), after="x" * 50_000)
                    for n in names
                ),
            ]
        )
        tracemalloc.start()
        rows = scan_pages(pages, pa.nulls(len(pages), pa.int64()))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert [page and page[0]["cells"][0] for page in rows.to_pylist()] == [
            None,
            *names,
        ]
        return peak_bytes

    assert 1.5 * measure_peak_memory(40) > measure_peak_memory(400)
