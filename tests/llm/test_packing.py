import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from clickmill.llm import plans
from clickmill.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    fill_windows,
    pack_documents,
)
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    read_rows,
    build_rows_with_edge_cases,
)


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that its pieces are contiguous and fit within `capacity`."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_differencing_matches_known_partitions():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]
    assert partition_by_differencing([], 0) == []


def test_adds_windows_until_all_pieces_fit():
    starts, windows = fill_windows(
        np.arange(5) * 6, np.full(5, 6), capacity=10, spare=float("inf")
    )
    assert (len(starts), sorted(windows)) == (5, [0, 1, 2, 3, 4])


def test_plan_packs_every_token_once_with_little_padding(
    spark, sample_data, library_ids
):
    pieces = plans.packed_pieces(spark, sample_data).collect()
    token_ids_by_doc = {
        doc_id: library_ids(text) + [0]
        for doc_id, text in read_rows(sample_data, "documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert np.mean(get_sequence_lengths(pieces, 1024)) > 0.99 * 1024


def test_handles_edge_cases_and_oversized_pool(table, library_ids):
    rng = random.Random(1)
    rows = (
        build_rows_with_edge_cases(
            [generate_random_text(rng, num_words) for num_words in (5, 50, 20, 30_000)]
        )
        + [(7, generate_random_text(rng, 30))] * 400
    )
    pieces_df = pack_documents(
        table(rows, extra=["pool", "ids"]), 64, separator_id=50256, pool_bytes=20_000
    )
    expected = Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in library_ids(text) + [50256]
    )
    pieces = pieces_df.collect()
    assert (
        Counter(
            (piece.doc_id, int(token))
            for piece in pieces
            for token in np.frombuffer(piece.ids, "<u4")
        )
        == expected
    )
    get_sequence_lengths(pieces, 64)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, padding_id=9).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert np.frombuffer(sequence.ids, "<u4")[sequence.n_tokens :].tolist() == [
            9
        ] * (64 - sequence.n_tokens)


def test_output_is_independent_of_input_partitioning(table):
    rng = random.Random(2)
    docs_df = table(
        enumerate(
            [generate_random_text(rng, rng.randint(1, 80)) for _ in range(200)]
            + EDGE_CASE_TEXTS
        )
    )
    original_rows, repartitioned_rows = (
        collect_sorted_tuples(pack_documents(df, 128, pool_bytes=9000))
        for df in (docs_df, docs_df.repartition(7))
    )
    assert original_rows == repartitioned_rows
    assert pack_documents(table([])).collect() == []
