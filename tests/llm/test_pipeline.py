import pytest

import corpus_pipeline
from skyledger.llm.documents import CORPUS_SCHEMAS, DOCUMENT_COLUMNS, read_corpus_table
from skyledger.sources.datasets import table_path
from skyledger.sources.scratch import materialize
from tests.llm.corpus import collect_by_id, replace_random_words, generate_text

ITEM = generate_text("item", 40)
PASSAGE = generate_text("passage", 60)


def write_input_folder(spark, input_dir, rows: list[tuple]) -> str:
    for table_name, table_rows in {"documents": rows, "benchmark": [(1, ITEM)]}.items():
        df = spark.createDataFrame(table_rows, CORPUS_SCHEMAS[table_name])
        df.coalesce(2).write.parquet(table_path(input_dir, table_name))
    return str(input_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {
        **{n: generate_text(n, 150, "fr" if n % 2 else "en") for n in range(10)},
        20: None,
        21: "",
        22: "1234 5678",
        30: generate_text(0, 150),
        31: replace_random_words(generate_text(2, 150), 0, 1),
        40: f"{generate_text(40, 100)}\n{PASSAGE}",
        41: f"{PASSAGE}\n{generate_text(41, 100)}",
        42: PASSAGE,
        50: f"{generate_text(50, 100)} {ITEM}",
        60: generate_text(60, 30_000),
    }
    languages = {n: "fr" if n % 2 else "en" for n in range(10)}
    rows = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text("no id", 80), "en", "web", 1)]
    return write_input_folder(spark, tmp_path_factory.mktemp("corpus"), rows)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = read_corpus_table(spark, folder, "documents")
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    dropped_ids_by_stage = [{None, 20, 21, 22}, {30, 31}, {42}, {50}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        conflicting_columns_df = docs_df.selectExpr(
            "*", "1 component_id", "2 n_removed", "3 contaminated"
        )
        docs_df = materialize(stage(spark, conflicting_columns_df, folder))
        remaining_ids -= dropped_ids
        assert (
            tuple(docs_df.columns) == DOCUMENT_COLUMNS
            and collect_by_id(docs_df).keys() == remaining_ids
        )
    retained_docs = collect_by_id(docs_df)
    assert PASSAGE in retained_docs[40].text
    assert (retained_docs[41].text, retained_docs[41].n_chars) == (
        generate_text(41, 100),
        len(generate_text(41, 100)),
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert {piece.doc_id for piece in pieces_df.collect()} == remaining_ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).collect()
        == []
    )
