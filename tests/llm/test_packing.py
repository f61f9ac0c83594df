"""Test bin packing against exhaustive search and per-item best fit, and sequence round trips."""

import random
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.llm.bin_patterns import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from gavel.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from gavel.llm.tokenizing import DocumentEncoder, tokenizer_path
from tests.builders import collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    largest_task_share,
    prose,
    table,
    encode_text,
    add_conflicting_columns,
)

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 30
PIECES_SCHEMA = "doc_id long, piece int, length long"


def expand_bin_patterns(patterns):
    return [
        [size for size, count in runs for _ in range(count)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


@cache
def fewest_bins(sizes, room=0):
    bin_counts = []
    for i, size in enumerate(sizes):
        needs_new_bin = size > room
        remaining_sizes = sizes[:i] + sizes[i + 1 :]
        bin_counts.append(
            needs_new_bin
            + fewest_bins(remaining_sizes, (CAPACITY if needs_new_bin else room) - size)
        )
    return min(bin_counts, default=0)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(5, 18) | st.integers(1, CAPACITY), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remainder = reduce_by_dominance(Counter(sizes), CAPACITY)
    remaining_sizes = tuple(sorted(Counter(remainder).elements()))
    assert sorted(
        sum(expand_bin_patterns(fixed_patterns), list(remaining_sizes))
    ) == sorted(sizes)
    assert all(
        sum(bin_items) <= CAPACITY for bin_items in expand_bin_patterns(fixed_patterns)
    )
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        remaining_sizes
    ) == fewest_bins(tuple(sorted(sizes)))


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + size <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + size,
        ]
    bins = expand_bin_patterns(best_fit_decreasing(Counter(sizes), CAPACITY))
    assert (sorted(map(sum, bins)), sorted(sum(bins, []))) == (
        sorted(loads),
        sorted(sizes),
    )


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    rng = random.Random(1)
    histograms = [Counter(rng.choices(range(22, 60), k=20)) for _ in range(400)]
    n_bins_with_reduction, n_bins_best_fit = (
        sum(len(expand_bin_patterns(pack(histogram, 100))) for histogram in histograms)
        for pack in (pack_histogram, best_fit_decreasing)
    )
    assert n_bins_with_reduction < n_bins_best_fit


def test_packing_plan_stays_small_for_trillions_of_items():
    histogram = {size: 10**12 // size + size for size in range(1, 2049)}
    patterns = pack_histogram(histogram, 2048)
    n_tokens = sum(size * count for size, count in histogram.items())
    assert (
        len(patterns) < 3 * 2048
        and sum(n_bins for _, n_bins in patterns) < 1.001 * n_tokens / 2048
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 5000),
        *(prose(seed, seed) for seed in range(80)),
    ]
    texts += [" a" * (count - 1) for count in (63, 64, 65, 128)]
    encoder = DocumentEncoder.load(spark, tokenizer_path(TOKENIZER), end_id=0)
    pieces_df = split_into_pieces(
        add_conflicting_columns(documents(spark, texts), "length ids"), encoder, 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )

    reconstructed = [b""] * len(texts)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert 4 * row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert reconstructed == [
        as_bytes([*encode_text(TOKENIZER, text), 0]) for text in texts
    ]
    lengths = [
        len(sequences[sequence_id]) // 4 for sequence_id in range(len(sequences))
    ]
    assert max(lengths) == 64 and 4 * sum(lengths) == sum(map(len, reconstructed))
    assert len(lengths) <= sum(lengths) / 64 + 4


def test_pieces_with_null_or_duplicate_ids_get_distinct_positions(spark):
    pieces_df = table(spark, PIECES_SCHEMA, [(1, 0, 5), (1, 0, 5), (None, 0, 5)])
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "offset row rank part count"), 10
    )
    assert collect_tuples(packed_df, "sequence_id", "offset", "rank") == [
        (0, 0, "mine"),
        (0, 5, "mine"),
        (1, 0, "mine"),
    ]


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)


def test_ranking_equal_length_pieces_avoids_task_skew(unbroadcast):
    pieces_df = unbroadcast.range(4000).selectExpr(
        "id AS doc_id", "0 AS piece", "7L AS length"
    )
    packed_df = pack_pieces(pieces_df, 15)
    assert packed_df.select("sequence_id", "offset").distinct().count() == 4000
    assert largest_task_share(packed_df) < 0.3
