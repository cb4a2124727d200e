"""Test balanced sampling with the cube method, per-source targets and document mixing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cohortlens.llm.cube import (
    run_flight_phase,
    run_landing_phase,
    find_undecided_units,
)
from cohortlens.llm.mixing import (
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
    with_targets,
)
from cohortlens.llm.queries import source_mix
from tests.llm.corpus import documents, write_corpus


@pytest.mark.parametrize(
    "sizes", [[900, 40, 31, 12, 12, 7, 3, 1], [5] * 8, [900] + [5] * 7]
)
def test_flight_phase_preserves_totals_and_mean_inclusion_probabilities(sizes):
    balancing_vars = np.column_stack([sizes, np.ones(8)])
    probs = np.linspace(0.1, 0.8, 8)
    trials = np.array(
        [
            run_flight_phase(probs, balancing_vars, np.random.default_rng(seed))
            for seed in range(1500)
        ]
    )
    assert max(len(find_undecided_units(trial)) for trial in trials) <= 2
    assert np.abs(trials @ balancing_vars - probs @ balancing_vars).max() < 1e-5
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.045)


def test_landing_phase_minimizes_word_count_error():
    balancing_vars = np.array([[100.0, 1], [30, 1], [5, 1]])
    assert run_landing_phase(np.array([0.6, 0.1, 1]), balancing_vars).tolist() == [
        0,
        1,
        1,
    ]


def test_landing_phase_matches_brute_force_and_excludes_earlier_unit_on_ties():
    rng = random.Random(0)
    for _ in range(200):
        sizes, probs = [rng.randint(1, 9) for _ in range(5)], [
            rng.choice([0.25, 0.5, 0.75]) for _ in range(5)
        ]
        target_words, target_docs = np.dot(sizes, probs), sum(probs)
        subsets = (
            units
            for size in range(6)
            if abs(size - target_docs) < 2
            for units in combinations(range(5), size)
        )
        best = min(
            (
                abs(sum(sizes[n] for n in units) - target_words),
                abs(len(units) - target_docs),
                [n in units for n in range(5)],
            )
            for units in subsets
        )
        assert (
            run_landing_phase(
                np.array(probs), np.column_stack([sizes, np.ones(5)])
            ).tolist()
            == best[2]
        )
    assert run_landing_phase(np.array([0.5, 0.5]), np.ones((2, 2))).tolist() == [0, 1]


def test_targets_match_iterative_redistribution_of_excess(spark):
    rng = random.Random(0)
    sources = [
        (n, int(rng.lognormvariate(6, 2)), float(rng.choice([5, 2, 1])))
        for n in range(30)
    ]
    targets, excess, uncapped_sources = (
        Counter(),
        1.5 * sum(size for _, size, _ in sources),
        sources,
    )
    while excess:
        for n, _, weight in uncapped_sources:
            targets[n] += (
                excess * weight / sum(source[2] for source in uncapped_sources)
            )
        excess = sum(max(targets[n] - 2 * size, 0) for n, size, _ in sources)
        targets = Counter({n: min(targets[n], 2 * size) for n, size, _ in sources})
        uncapped_sources = [
            source for source in sources if targets[source[0]] < 2 * source[1]
        ]
    targets_df = with_targets(
        spark.createDataFrame(sources, "source int, source_size long, weight double"),
        1.5,
        2,
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        targets
    )


def test_duplicate_rows_are_sampled_individually(spark):
    corpus_df = documents(
        spark, [(0, "a b c d e")] * 1000 + [(n, "v w x y z") for n in range(1, 21)]
    )
    weights_df = assign_cyclic_weights(corpus_df, [1])
    plan = plan_mix(corpus_df, weights_df, budget=1.5).collect()
    assert plan[0].target == 7650 and abs(sum(row.taken for row in plan) - 7650) < 5
    assert Counter(row.copies for row in plan if row.doc_id == 0) == {1: 500, 2: 500}
    mixed_rows = (
        mix_documents(corpus_df.repartition(3), weights_df, budget=1.5)
        .select("doc_id", "copy")
        .collect()
    )
    assert sorted(mixed_rows) == sorted(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )


def test_targets_follow_weights_and_are_capped_at_twice_source_size(spark, tmp_path):
    sizes = {"B": 10, "a": 100, "é": 1000, "😀": 200, None: 690}
    rows = [
        (n, "w\t" * size, None, source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    actual = {
        row.source: row
        for row in source_mix(spark, write_corpus(tmp_path, documents=rows)).collect()
    }
    # The sources with weights 5, 2, 5 and 2 hit their caps in turn, leaving 1,000 of the 3,000-word budget.
    assert [actual[source].target for source in sizes] == [20, 200, 1000, 400, 1380]
    assert all(
        row.size == row.source_size == sizes[row.source] and row.taken == row.target
        for row in actual.values()
    )


def test_skewed_sources_meet_word_and_document_targets_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * int(rng.lognormvariate(3, 1.2) + 1),
            None,
            "hot" if n % 4 else f"s{n % 3}",
        )
        for n in range(3000)
    ]
    corpus_df = documents(spark, rows)
    weights_df = spark.createDataFrame(
        [("hot", 6.0), ("s0", 1.0), ("s1", 0.5)], "source string, weight double"
    )
    plan = plan_mix(corpus_df, weights_df, budget=1.2).collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for group in rows_by_source.values():
        sampling_rate = group[0].target / group[0].source_size
        assert abs(sum(row.taken for row in group) - group[0].target) <= np.mean(
            [row.size for row in group]
        )
        assert abs(sum(row.copies for row in group) - sampling_rate * len(group)) < 2
        assert {row.copies for row in group} <= {
            np.floor(sampling_rate),
            np.ceil(sampling_rate),
        }
    capped_target = 2 * rows_by_source["s0"][0].source_size
    remaining = 1.2 * sum(row.size for row in plan) - capped_target
    targets = {source: group[0].target for source, group in rows_by_source.items()}
    assert targets == pytest.approx(
        {"hot": remaining * 12 / 13, "s0": capped_target, "s1": remaining / 13, "s2": 0}
    )
    mixed_rows = (
        mix_documents(corpus_df.repartition(7), weights_df, budget=1.2)
        .select("doc_id", "copy")
        .collect()
    )
    assert sorted(mixed_rows) == sorted(
        (row.doc_id, copy + 1) for row in plan for copy in range(row.copies)
    )


def test_duplicate_rows_are_counted_and_empty_documents_are_not_sampled(spark):
    corpus_df = documents(
        spark, [(1, "a b"), (1, "a b"), (None, "c d e"), (2, None), (3, " ")]
    )
    weights_df = assign_cyclic_weights(corpus_df, [1])
    plan = (
        plan_mix(corpus_df, weights_df, budget=5)
        .select("doc_id", "size", "source_size", "taken")
        .collect()
    )
    assert Counter(map(tuple, plan)) == {
        (1, 2, 7, 4): 2,
        (None, 3, 7, 6): 1,
        (2, 0, 7, 0): 1,
        (3, 0, 7, 0): 1,
    }
    assert Counter(
        row.doc_id for row in mix_documents(corpus_df, weights_df, budget=5).collect()
    ) == {1: 4, None: 2}
