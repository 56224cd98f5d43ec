import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from punctua.llm.packing import Packer, Packing, Piece, pack_documents, sequence_pieces
from punctua.llm.queries import run_packing
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    table,
)
from tests.support.compare import records, collect_sorted_tuples


def place_all(packer, sizes):
    for doc_id, size in enumerate(sizes):
        yield from packer.place(Piece(doc_id, 0, size, np.arange(size)))


def layout(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return sorted(lengths.values())


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(Packing(length=10, open_windows=2, max_padding=10))
    assert layout(place_all(packer, [5, 7, 2, 6])) == [[(1, 7), (2, 2)]]
    assert layout(packer.windows) == [[(3, 6)], [(0, 5)]]


def test_window_exceeding_max_padding_is_filled_before_eviction():
    packer = Packer(Packing(length=10, open_windows=1, max_padding=1))
    assert layout(place_all(packer, [7, 6, 6, 2])) == [
        [(0, 7), (1, 3)],
        [(1, 3), (2, 6)],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 6), st.integers(0, 5))
def test_packer_bounds_open_windows_and_padding_without_losing_tokens(
    sizes, open_windows, max_padding
):
    packer, closed_windows = Packer(Packing(16, open_windows, max_padding)), []
    for window in place_all(packer, sizes):
        assert len(packer.windows) <= open_windows
        closed_windows.append(window)
    closed_windows += packer.drain()
    assert all(0 <= window.room <= max_padding for window in closed_windows[:-1])
    packed = [
        (p.doc_id, token_id)
        for window in closed_windows
        for p in window.pieces
        for token_id in p.ids
    ]
    assert sorted(packed) == [
        (doc_id, n) for doc_id, size in enumerate(sizes) for n in range(size)
    ]


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, token_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(rng, 30_000),
        *(random_sentence(rng, n) for n in range(1, 120)),
    ]
    config = Packing(length=128, open_windows=4, max_padding=2)
    sequences_df = pack_documents(
        documents(spark, texts).repartition(5), vocabulary, config
    )
    pieces = records(sequence_pieces(sequences_df).orderBy("doc_id", "start"))

    restored = defaultdict(list)
    for piece in pieces:
        assert piece["start"] == len(restored[piece["doc_id"]])
        restored[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert restored == dict(enumerate(map(token_ids, texts)))
    assert all(
        piece["doc_tokens"] == len(restored[piece["doc_id"]]) for piece in pieces
    )
    assert set(sequence_lengths(pieces)[1:]) <= {126, 127, 128}


def test_packs_duplicate_rows_and_null_keys(spark, vocabulary):
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, ids int",
        [(1, "a", 0), (1, "a", 0), (None, None, 0)],
    )
    pieces_df = sequence_pieces(pack_documents(docs_df, vocabulary))
    assert collect_sorted_tuples(pieces_df, "doc_id", "start", "length") == [
        (1, 0, 2),
        (1, 0, 2),
        (None, 0, 1),
    ]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(table(spark, DOCUMENT_SCHEMA), vocabulary).collect() == []


def test_query_reports_correct_checksums(spark, corpus, corpus_rows, token_ids):
    ids_by_doc = {
        row["doc_id"]: np.array(token_ids(row["text"]), "<u4")
        for row in corpus_rows("documents")
    }
    pieces = records(run_packing(spark, corpus))
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids)
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert 1016 <= lengths[1] and lengths[-1] == 1024
