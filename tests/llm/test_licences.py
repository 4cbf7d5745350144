import re
import textwrap
from itertools import pairwise

import pytest

from placetally.llm import jobs
from placetally.llm.licence_templates import TEMPLATES
from placetally.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_sample_table,
)

LICENCE_TEXTS = dict(reversed(TEMPLATES))


def dice(left: str, right: str) -> float:
    a, b = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_identifies_each_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(1)} {template} {generate_text(2)}" for _, template in TEMPLATES
    ]
    assert collect_by_doc_id(
        scan_licences(make_documents(spark, texts)), "licences"
    ) == [[name] for name, _ in TEMPLATES]


def test_edited_and_reflowed_text_matches_with_exact_dice_coefficient(spark):
    template = LICENCE_TEXTS["BSD-3-Clause"]
    edited = re.sub("(?i)the copyright holders?", "Acmé Tools Ltd", template)
    comment = textwrap.indent(textwrap.fill(edited, 50), " * ")
    text = f"{generate_text(1, 20_000)}\n/*\n{comment}\n */ int main() {{}}"
    ((match,),) = collect_by_doc_id(
        scan_licences(make_documents(spark, [text])), "licence_matches"
    )
    passage = text[match.start : match.end]
    assert passage.startswith("Redistribution and") and passage.endswith("DAMAGE")
    assert (match.licence, match.dice) == (
        "BSD-3-Clause",
        pytest.approx(dice(passage, template)),
    )
    assert match.dice < 1


def test_detects_adjacent_and_repeated_notices(spark):
    text = (
        "ALL!! RIGHTS!! RESERVED. Under the MIT licence. Again: under the MIT License"
    )
    (matches,) = collect_by_doc_id(
        scan_licences(make_documents(spark, [text])), "licence_matches"
    )
    assert [match.licence for match in matches] == [
        "LicenseRef-all-rights-reserved",
        "MIT",
        "MIT",
    ]


def test_fragments_mentions_and_edge_case_texts_do_not_match(spark):
    texts = [
        LICENCE_TEXTS["MIT"][:400],
        "Licensed under the Apache License, Version 1.1",
        "They studied at MIT and drove under the bridge without a license.",
        "All rights are reserved for the members of the club.",
        "of the " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    assert collect_by_doc_id(
        scan_licences(make_documents(spark, texts)), "licences"
    ) == [[]] * len(texts)


def test_custom_templates_match_at_threshold_and_ties_resolve_to_first(spark):
    templates = [
        ("first", "a b c d e f g"),
        ("second", "a b c d e f g"),
        ("no bigram", "a"),
    ]
    docs = make_documents(spark, ["a b c d e", "a b c d"])
    scanned_df = scan_licences(docs, templates, min_dice_percent=80)
    assert collect_by_doc_id(scanned_df, "licence_matches") == [
        [(0, 9, "first", 0.8)],
        [],
    ]
    assert collect_by_doc_id(scan_licences(docs, []), "licences") == [[], []]


def test_job_detects_notices_in_sample_data(spark, data_dir):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    assert collect_by_doc_id(jobs.document_licences(spark, data_dir), "licences") == [
        [name for name, notice in notices.items() if notice in row["text"]]
        for row in read_sample_table(data_dir, "documents")
    ]
