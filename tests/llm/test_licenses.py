import re

from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.license_templates import TEMPLATES
from skyledger.llm.licenses import patience_alignment, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_edge_case_ids,
)
from tests.support import read_input_rows

LICENSE_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def render_template(template) -> str:
    return " ".join(re.sub("[{}]", "", template.text).split())


@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = patience_alignment(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert bool(pairs) == bool(set(left) & set(right))
    assert len(patience_alignment(left, left)) == len(left)


def test_repeated_words_are_aligned_within_the_gaps_between_anchors():
    left = "the a the b the c".split()
    right = "c the a x the b the".split()
    assert patience_alignment(left, right) == [(0, 1), (1, 2), (2, 4), (3, 5), (4, 6)]


def test_distinguishes_similar_templates_embedded_in_text(spark):
    texts = [
        f"{generate_text(n, 50)} é {render_template(template)} {generate_text(-n, 50)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts)))
    for doc_id, template in enumerate(TEMPLATES):
        (match,) = actual[doc_id].matches
        assert (match.license, match.coverage) == (template.license, 1.0)
        matched_bytes = texts[doc_id].encode()[match.start : match.end]
        assert matched_bytes.decode() == render_template(template).rstrip(".")


def test_handles_edited_repeated_and_missing_notices(spark):
    full_mit_text = max(
        (
            render_template(template)
            for template in TEMPLATES
            if template.license == "MIT"
        ),
        key=len,
    )
    texts = [
        replace_random_words(full_mit_text, 0, 8).replace(", ", ",\n * "),
        replace_random_words(full_mit_text, 0, 40),
        "Released under the MIT License.\n" * 3,
        f"All rights reserved. Released under the MIT License. {generate_text(0, 9000)} under CC BY-NC 4.0",
        "All rights reserved. Licensed under the Apache License, Version 2.0",
        "Released under the ACME License. They study at MIT, and the rights are all reserved.",
    ]
    actual = collect_by_id(scan_licenses(create_documents_df(spark, texts)))
    assert [
        (actual[doc_id].license, len(actual[doc_id].matches)) for doc_id in range(6)
    ] == [
        ("MIT", 1),
        (None, 0),
        ("MIT", 3),
        ("CC-BY-NC-4.0", 3),
        ("Apache-2.0", 2),
        (None, 0),
    ]
    assert 0.85 < actual[0].coverage < 0.95


def test_edge_case_rows_have_no_license(spark):
    rows, _ = with_edge_case_ids(EDGE_CASE_TEXTS)
    actual = scan_licenses(create_documents_df(spark, rows)).collect()
    assert [(row.license, row.matches) for row in actual] == [(None, [])] * len(rows)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_query_detects_notices_in_stored_documents(spark, data_dir):
    actual = collect_by_id(queries.licenses(spark, data_dir))
    for row in read_input_rows(data_dir, "documents"):
        expected_licenses = {
            name for notice, name in LICENSE_BY_NOTICE.items() if notice in row["text"]
        }
        matched_licenses = {match.license for match in actual[row["doc_id"]].matches}
        assert expected_licenses <= matched_licenses
        assert re.search("(?i)license|rights", row["text"]) or not matched_licenses
