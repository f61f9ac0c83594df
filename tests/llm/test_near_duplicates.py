"""Test near-duplicate groups against brute force, and connected components against union-find."""

import random
from itertools import combinations

import pytest

from gavel.llm.circles import CandidateGroupVerifier
from gavel.llm.components import connected_components
from gavel.llm.groups import Grouping
from gavel.llm.minhash import MinHash
from gavel.llm.near_duplicates import (
    DOCUMENT_BYTES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    largest_task_share,
    prose,
    to_string_array,
    table,
    add_conflicting_columns,
    words_of,
)


def shingles_of(text):
    words = words_of(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, threshold_percent):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in sorted(roots.items())
    ]


def mutate_text(text, n_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Generate many variants of one text, some similar to it and some only to each other."""
    rng = random.Random(2)
    texts = [prose("base", 150)]
    for _ in range(150):
        parent = rng.choice([texts[0], rng.choice(texts)])
        texts.append(mutate_text(parent, rng.choice([0, 1, 2, 3, 4]), rng))
    rng.shuffle(texts)
    return (
        texts
        + [prose(seed) for seed in range(20)]
        + EDGE_CASE_TEXTS * 2
        + ["É b", "é B", "é b"]
    )


def test_groups_match_all_pairs_comparison(spark, crowded):
    groups_df = find_near_duplicate_groups(documents(spark, crowded), MinHash(0.85))
    expected = reference_duplicate_groups(crowded, 85)
    assert (
        collect_tuples(groups_df) == expected
        and 40 < sum(row[3] for row in expected) < 150
    )


def test_no_edges_are_lost_when_large_candidate_group_is_split_across_tasks(
    unbroadcast, crowded
):
    docs_df = documents(unbroadcast, crowded)
    groups_df = find_near_duplicate_groups(
        docs_df, MinHash(0.85), block_bytes=6 * DOCUMENT_BYTES
    )
    assert collect_tuples(groups_df) == reference_duplicate_groups(crowded, 85)


def test_near_copies_and_templated_texts_skip_pairwise_block_comparison(
    spark, monkeypatch
):
    base = prose("base", 200)
    template = prose("template", 200)
    original_link = CandidateGroupVerifier._link
    row_counts = []
    leader = f"{base} {prose('tail', 60)}"
    texts = [leader, *(f"{base} copy{i}" for i in range(150))]
    texts += [f"{template} {prose(seed, 50)}" for seed in range(150)]

    def link_spy(verifier, blocks_df, *args):
        row_counts.append(blocks_df.count())
        return original_link(verifier, blocks_df, *args)

    monkeypatch.setattr(CandidateGroupVerifier, "_link", link_spy)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), MinHash(0.85), 10 * DOCUMENT_BYTES
    )
    assert collect_tuples(groups_df) == reference_duplicate_groups(
        texts, 85
    ) and row_counts[1:] == [0]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    def make_text(word_prefix, n_shingles):
        return " ".join(f"{word_prefix}{i}" for i in range(n_shingles + 4))

    shared_prefix = prose("opening", 20_000)
    texts = [
        make_text("a", 100),
        make_text("a", 80),
        make_text("b", 100),
        make_text("b", 79),
    ]
    texts += [
        shared_prefix,
        f"{shared_prefix} {prose(1, 100)}",
        f"{shared_prefix} {prose(2, 20_000)}",
    ]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert [
        root for _, root in collect_tuples(groups_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    first, second = prose(1), prose(2)
    docs = [
        (5, first),
        (5, first),
        (5, second),
        (7, second),
        (7, second),
        (None, first),
        (9, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, docs), "node component kept leader digest weight count"
    )
    assert collect_tuples(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        *[(5, 5, True)] * 3,
        *[(7, 5, False)] * 2,
        (9, 9, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, collect_column(deduplicated_df, "doc_id")) == (
        docs.columns,
        [None, 5, 5, 5, 9],
    )


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash(0.85)
    assert (
        1 - 0.85**minhash.rows_per_band
    ) ** minhash.bands <= minhash.miss_probability
    pairs = [
        [" ".join(f"{pair_id}w{i}" for i in range(n)) for n in (104, 89)]
        for pair_id in range(500)
    ]
    signatures = minhash.signatures(
        minhash.shingle_sets(to_string_array(sum(pairs, [])))
    )
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreement.mean() / minhash.hashes == pytest.approx(0.85, abs=0.005)
    assert agreement.std() == pytest.approx(
        (minhash.hashes * 0.85 * 0.15) ** 0.5, rel=0.15
    )
    assert agreement.min() >= minhash.min_agreement


def test_skewed_group_is_spread_across_tasks_and_gets_correct_range(unbroadcast):
    skewed_df = unbroadcast.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 3) AS bucket", "id"
    )
    result_df = Grouping("bucket", "id", n_rows=6000).with_range(skewed_df)
    expected = [
        (-1, 0, 5997),
        *((bucket, 3 * bucket + 1, 3 * bucket + 2) for bucket in range(2000)),
    ]
    assert (
        sorted(set(collect_tuples(result_df, "bucket", "lowest", "highest")))
        == expected
    )
    assert largest_task_share(result_df.where("lowest < highest")) < 0.25


def test_connected_components_match_union_find(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *((2**40, leaf) for leaf in range(100, 300))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        table(spark, "a long, b long", [*edges, *edges, (None, 1)])
    )
    assert collect_tuples(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
