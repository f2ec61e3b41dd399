import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import (
    FirstFitPacker,
    assemble_sequences,
    pack_documents,
    resolve_tokenizer_path,
)
from skyledger.llm.token_ids import TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_edge_case_ids,
)
from tests.support import collect_sorted_rows, read_input_rows

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "it",
    "'s",
    "'",
    "é",
    "漢",
    "7",
    ".",
    "<",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path()))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Tokenizer, TokenEncoder]:
    tokenizer_json = resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), TokenEncoder(
        tokenizer_json, max_bytes=800
    )


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(
    pieces: list, texts: dict, tokenizer: Tokenizer, max_length: int
) -> float:
    """Assert each token is in exactly one piece and sequences have no gaps; return the padding ratio."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document.keys() == texts.keys()
    for doc_id, doc_pieces in by_document.items():
        token_ids = np.array([*encode_token_ids(tokenizer, texts[doc_id]), 1], "<u4")
        position = 0
        for piece in sorted(doc_pieces, key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(token_ids)
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]]
            and sum(lengths) <= max_length
        )
    return 1 - sum(piece.length for piece in pieces) / (max_length * len(by_sequence))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode([text.encode() for text in texts])
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


@given(st.lists(st.integers(1, 20), max_size=80))
def test_first_fit_packer_matches_linear_search(sizes):
    packer = FirstFitPacker(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert packer.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_edge_case_packing_is_independent_of_partitioning(spark, tokenizer):
    rows, texts_by_id = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            "a" + " a" * 62,
            *(generate_text(n % 9, n) for n in range(90)),
        ]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(
            create_documents_df(spark, input_rows, partitions),
            resolve_tokenizer_path(),
            64,
            group_size=20,
        )
        for input_rows, partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert_valid_packing(
        single_partition_df.selectExpr("*", "crc32(ids) ids_crc32").collect(),
        texts_by_id,
        tokenizer,
        64,
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


def test_sequences_are_assembled_in_order_and_padded(spark, tokenizer):
    pieces_df = pack_documents(
        create_documents_df(spark, ["a", "a b c"]), resolve_tokenizer_path(), 8
    )
    (sequence,) = assemble_sequences(pieces_df, 8, pad_id=300).collect()
    expected = [
        *encode_token_ids(tokenizer, "a b c"),
        1,
        *encode_token_ids(tokenizer, "a"),
        1,
        300,
        300,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.doc_ids, sequence.lengths) == ([1, 0], [4, 2])


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), resolve_tokenizer_path()
        ).collect()
        == []
    )


def test_query_padding_is_below_one_percent(spark, data_dir, tokenizer):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(data_dir, "documents")
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert assert_valid_packing(pieces, texts, tokenizer, 2048) < 0.01
