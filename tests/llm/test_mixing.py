from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortforge.llm import queries
from cohortforge.llm.knapsack import closest_subset, fit_budget
from cohortforge.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    assert_rows_preserved,
    make_document,
    make_documents_df,
    make_edge_case_rows,
    prose,
    split_words,
)


def compute_capped_allocations(sizes, scale):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while len(capped) < len(sizes):
        budget_per_weight = (scale * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes.keys() - capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes.keys() - capped
            if budget_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            break
        capped |= newly_capped
    return {
        source: capped.get(source, budget_per_weight * weights[source])
        for source in sizes
    }


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 4)), max_size=4),
    st.integers(0, 150),
)
def test_closest_subset_matches_brute_force(length_counts, budget):
    lengths, counts = np.array(length_counts, np.int64).reshape(-1, 2).T
    selected = closest_subset(lengths, counts, budget, np.random.default_rng(0))
    totals = [
        np.dot(candidate, lengths)
        for candidate in product(*(range(count + 1) for count in counts))
    ]
    assert ((0 <= selected) & (selected <= counts)).all()
    assert selected @ lengths == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_fills_large_budget_exactly_and_proportionally():
    lengths = np.arange(1, 3000)
    counts = np.full(2999, 10**7)
    budget = int(lengths @ counts) // 3 + 1
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected @ lengths == budget
    assert selected / counts == pytest.approx(1 / 3, rel=0.01)


def test_source_mix_query_meets_per_source_targets(spark, data_dir):
    actual = queries.source_mix(spark, data_dir).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_capped_allocations(sizes, 1.5)
    assert len(actual) == queries.read_documents(spark, data_dir).count()
    assert all(
        row.target == pytest.approx(targets[row.source]) and 0 <= row.copies <= 2
        for row in actual
    )
    assert all(
        sampled_sizes[source] == pytest.approx(target, rel=0.002)
        for source, target in targets.items()
    )


def test_plan_mix_handles_edge_cases_regardless_of_order_and_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        make_document(30, "", source="blank"),
        make_document(31, prose(1, 9), source="Éa"),
    ]
    rows += [make_document(100 + i, prose(0, 10), source="hot") for i in range(400)]
    docs_df = make_documents_df(spark, rows, ["size", "_band", "count", "a.b"])
    actual = plan_mix(docs_df, [5, 2, 1], scale=0.2).collect()
    assert_rows_preserved(actual, rows, ["_band", "count", "a.b"])
    sizes = Counter()
    for row in actual:
        assert row.size == len(split_words(row.text))
        sizes[row.source] += row.size
    targets = compute_capped_allocations(sizes, 0.2)
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert (
        abs(
            sum(row.size * row.copies for row in actual if row.source == "hot")
            - targets["hot"]
        )
        <= 5.5
    )

    reordered = plan_mix(
        make_documents_df(spark, rows[::-1]).coalesce(1), [5, 2, 1], scale=0.2
    ).collect()
    assert Counter((row.doc_id, row.copies) for row in reordered) == Counter(
        (row.doc_id, row.copies) for row in actual
    )


def test_named_weights_upsample_listed_sources_and_drop_others(spark):
    docs_df = make_documents_df(
        spark,
        [
            make_document(n, prose(n, 10), source=["a", None, "c"][n % 3])
            for n in range(60)
        ],
    )
    mixed_df = mix_sources(docs_df, {"a": 7, None: 5})
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 35, None: 25}


def test_mix_sources_avoids_shuffle(spark, data_dir, capsys):
    mix_sources(queries.read_documents(spark, data_dir), **queries.MIX).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_plan_mix_handles_empty_input(spark):
    assert plan_mix(make_documents_df(spark, []), [1]).count() == 0


def test_mix_sources_avoids_shuffle_with_low_broadcast_threshold(spark, capsys):
    docs_df = make_documents_df(
        spark,
        [make_document(n, prose(n, 5 + n), source="ab"[n % 2]) for n in range(80)],
    )
    expected = Counter(row.doc_id for row in mix_sources(docs_df, [3, 1]).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        (mixed_df := mix_sources(docs_df, [3, 1])).explain()
        assert Counter(row.doc_id for row in mixed_df.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
