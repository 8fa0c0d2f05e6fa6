import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tallyroute.llm import queries, tokenizing
from tallyroute.llm.packing import assemble_sequences, pack_documents
from tallyroute.llm.tokenizing import CachingTokenizer, resolve_tokenizer_path
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, random_words

FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u2003\u3000\x1c",
    *(" ", "  ", "'s", "'", "a", "Th", "é", "à", "9", ".", "語", "😀", "<|endoftext|>"),
    *(",", "\n", " the", "ÿ", "×", "Ж", "ß", "@", "[", "\u0301"),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    cached = CachingTokenizer(Path(resolve_tokenizer_path(name)).read_text())
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = cached.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def assert_same_ids(reference: Tokenizer, texts: list[str]) -> None:
    ids, offsets = CachingTokenizer(reference.to_str()).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_token_ids_match_for_low_code_points_in_and_around_words():
    texts = [
        f"the{char}re {char}, a{char}.\n{char}s{char}\nIn {char} "
        for char in map(chr, range(0x900))
    ]
    assert_same_ids(
        Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER)), texts
    )


@pytest.mark.parametrize(
    "token",
    [
        "ther",
        "e.g",
        "a\nb",
        AddedToken("x1", lstrip=True),
        AddedToken("x1", rstrip=True),
    ],
)
def test_added_tokens_match_within_words_and_across_splits(token):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    reference.add_tokens([token])
    assert_same_ids(reference, ["another one, e.g. a\nb or\nx1 x1\nmore", ""])


def test_documents_round_trip_through_packed_sequences(spark, as_if_large, encode):
    rows = [
        *((doc_id, " ".join(random_words(doc_id, doc_id * 7))) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]
    pieces = pack_documents(
        make_df(spark, rows),
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=1,
        sequence_length=100,
    )
    sequences = (
        assemble_sequences(pieces, pad_id=7, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(row.n_tokens == 100 for row in sequences[:-1])

    documents = []
    for row in sequences:
        for piece in row.boundaries:
            if piece.start == 0:
                documents.append((piece.doc_id, []))
            documents[-1][1].extend(
                np.frombuffer(row.ids, "<u4")[
                    piece.offset : piece.offset + piece.length
                ].tolist()
            )
    assert documents == [(doc_id, encode(text)) for doc_id, text in rows]


@pytest.mark.parametrize(
    ("texts", "expected"), [(0, []), (2, [[1, 1]]), (3, [[1, 1, 1, 7, 7, 7]])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, texts, expected):
    pieces = pack_documents(
        make_df(spark, [(1, None)] * texts),
        resolve_tokenizer_path(queries.TOKENIZER),
        1,
        6,
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pieces, 7, 6).collect()
    ] == expected


def test_query_packs_each_token_exactly_once(spark, sample, encode):
    ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text in fetch_sql_rows(sample, "SELECT doc_id, text FROM documents")
    }
    packed_counts, global_offset = Counter(), 0
    for piece in (
        queries.packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    ):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4").tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
        global_offset += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
