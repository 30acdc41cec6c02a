import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortforge.llm import near_dedup, queries, queries_sql
from cohortforge.llm.connected import connected_components
from cohortforge.llm.minhash import (
    ShingleSets,
    required_half_keys,
    false_negative_probability,
)
from cohortforge.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from cohortforge.llm.set_links import find_candidate_pairs
from cohortforge.session import create_local_df
from tests.llm.corpus import (
    ascii_lower,
    assert_rows_preserved,
    make_document,
    make_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.sql_support import assert_matches_sql


def shingles_in(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_near_duplicate_pairs(texts):
    shingle_sets = list(enumerate(map(shingles_in, texts)))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate near-threshold variants (originals omitted), a chain of edits, texts sharing a passage, and duplicates."""
    rng, texts = random.Random(0), [prose(0, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(prose(1 + i % 3, 100), rng.randint(1, 3), rng)
        for i in range(120)
    ]
    texts += [
        f"{prose(5, 60)} {prose(1000 + i, rng.randint(5, 30))}" for i in range(60)
    ]
    texts += [prose(6, 30), prose(6, 30).upper()] * 60 + ["a b", "A\tb", "a b c", "b a"]
    rng.shuffle(texts)
    return texts


def test_near_duplicates_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        data_dir,
        queries_sql.NEAR_DUPLICATE_CLASSES,
    )


def test_filter_false_positives_do_not_drop_documents(spark, monkeypatch):
    monkeypatch.setattr(
        near_dedup, "filter_of", partial(near_dedup.filter_of, most_bytes=8)
    )
    originals = [make_document(100 + i, prose(2000 + i, 30)) for i in range(50)]
    duplicates = [make_document(1000 + i, originals[i % 5][1]) for i in range(200)]
    actual = drop_near_duplicates(
        make_documents_df(
            spark,
            make_edge_case_rows() + originals + duplicates,
            ["_place", "row", "a.b"],
        )
    ).collect()
    assert_rows_preserved(
        actual, {*make_edge_case_rows(), *originals}, ["_place", "row", "a.b"]
    )


def test_mark_near_duplicates_handles_empty_input(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_prefix_filter_has_no_false_negatives_and_few_false_positives(spark):
    texts = sorted(set(make_near_duplicate_texts()))
    shingle_sets = ShingleSets(pa.array([text.encode() for text in texts]), 5)
    shingles = np.split(shingle_sets.values.view(np.int64), shingle_sets.offsets[1:-1])
    rows = zip(
        range(len(texts)),
        range(len(texts)),
        shingle_sets.sizes,
        shingles,
        shingle_sets.parities(),
    )
    shingles_df = create_local_df(
        spark,
        rows,
        "node long, component long, size long, shingles array<long>, parity array<long>",
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in find_candidate_pairs(shingles_df, Fraction(4, 5)).collect()
    }
    expected_pairs = set(find_near_duplicate_pairs(texts))
    assert expected_pairs <= candidate_pairs and len(candidate_pairs) < 2 * len(
        expected_pairs
    )


def test_lsh_false_negative_rate_matches_prediction():
    rng, num_half_keys = random.Random(0), 4
    pairs = (
        (prose(seed, 94), f"{prose(seed, 84)} {prose(rng.random(), 10)}")
        for seed in range(1500)
    )
    texts = [text for pair in pairs for text in pair]
    keys = ShingleSets(pa.array([text.encode() for text in texts]), 5).half_keys(
        num_half_keys, seed=0
    )
    false_negatives = (keys[0::2] == keys[1::2]).sum(axis=1) < 2
    assert false_negatives.mean() == pytest.approx(
        false_negative_probability(0.8, num_half_keys), abs=0.04
    )
    assert (
        false_negative_probability(0.8, required_half_keys(0.8, 1e-6))
        <= 1e-6
        < false_negative_probability(0.8, required_half_keys(0.8, 1e-6) - 1)
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
