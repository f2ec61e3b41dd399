import zlib

import pytest

from skyledger.llm import queries
from skyledger.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support import collect_sorted_rows, read_input_rows

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (None, generate_text((lang, n), 400, lang), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    rows += [(1, None, "xx"), (2, "123", "yy"), (3, generate_text(0, 50), None)]
    return fit_language_profiles(spark.createDataFrame(rows, LABELLED_DOCUMENT_SCHEMA))


def make_mixed_language_text(**word_counts: int) -> str:
    return " ".join(
        generate_text("mixed", count, lang) for lang, count in word_counts.items()
    )


def test_fit_ignores_rows_without_label_or_letters(profiles):
    assert profiles.languages == ("de", "en", "fr")


def test_estimates_language_proportions_and_ignores_single_foreign_word(
    spark, profiles
):
    texts = [
        make_mixed_language_text(fr=280, de=120),
        make_mixed_language_text(en=200, fr=120, de=80),
        make_mixed_language_text(de=400, en=1),
    ]
    actual = collect_by_id(
        identify_languages(create_documents_df(spark, texts), profiles)
    )
    assert dict(actual[0].languages) == pytest.approx({"fr": 0.7, "de": 0.3}, abs=0.02)
    assert dict(actual[1].languages) == pytest.approx(
        {"en": 0.5, "fr": 0.3, "de": 0.2}, abs=0.02
    )
    assert dict(actual[2].languages) == {"de": 1.0}
    assert (actual[0].lang_pred, actual[0].score) == (
        "fr",
        pytest.approx(0.7, abs=0.02),
    )


def test_detects_all_fitted_languages_in_one_text(spark):
    # Synthetic languages of one word each.
    words = {lang: f"{lang * 5} " for lang in "abcdef"}
    labelled_rows = [(None, word * 50, lang) for lang, word in words.items()]
    fitted_profiles = fit_language_profiles(
        spark.createDataFrame(labelled_rows, LABELLED_DOCUMENT_SCHEMA)
    )
    mixtures = [
        {"a": 0.45, "b": 0.2, "c": 0.2, "d": 0.15},
        {"a": 0.25, "b": 0.2, "c": 0.2, "d": 0.15, "e": 0.1, "f": 0.1},
        {"f": 1.0},
    ]
    texts = [
        "".join(words[lang] * round(400 * mix[lang]) for lang in mix)
        for mix in mixtures
    ]
    docs_df = create_documents_df(spark, texts)
    actual = collect_by_id(identify_languages(docs_df, fitted_profiles))
    for doc_id, proportions in enumerate(mixtures):
        assert dict(actual[doc_id].languages) == pytest.approx(proportions, abs=0.01)
    assert collect_sorted_rows(
        filter_by_language(docs_df, fitted_profiles), "doc_id"
    ) == [(2,)]


def test_edge_case_predictions_are_independent_of_partitioning(spark, profiles):
    rows, texts_by_id = with_edge_case_ids([*EDGE_CASE_TEXTS, "€ — 😀", "漢字"])
    result_df = identify_languages(create_documents_df(spark, rows, 1), profiles)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        identify_languages(create_documents_df(spark, rows[::-1]), profiles)
    )
    assert result_df.count() == len(rows)
    for row in result_df.filter("doc_id IS NOT NULL").collect():
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, texts_by_id[row.doc_id] or "")
        )
        assert 0 <= row.score <= (0.5 if texts_by_id[row.doc_id] == "漢字" else 1)


def test_filter_returns_unchanged_rows_in_requested_languages(spark, profiles):
    texts = [
        make_mixed_language_text(en=50),
        make_mixed_language_text(fr=50),
        make_mixed_language_text(en=40, fr=36, de=36),
        None,
        "42",
    ]
    docs_df = create_documents_df(spark, texts)
    assert collect_sorted_rows(
        filter_by_language(docs_df, profiles)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 2"))
    assert collect_sorted_rows(
        filter_by_language(docs_df, profiles, wanted=["fr"]), "doc_id"
    ) == [(1,)]


def test_handles_empty_tables(spark, profiles):
    empty_profiles = fit_language_profiles(
        spark.createDataFrame([], LABELLED_DOCUMENT_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, ["a"]), empty_profiles)
    ) == [(0, "und", 0.0, [])]
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = collect_by_id(queries.languages(spark, data_dir))
    docs = read_input_rows(data_dir, "documents")
    held_out = [row for row in docs if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in predictions if predictions[doc_id].held_out
    }
    n_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    )
    assert n_correct / len(held_out) > 0.98
