"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest

from cohortlens.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from cohortlens.llm.jaccard import JaccardJoin, drop_near_duplicates
from cohortlens.llm.prefixes import compute_prefix_lengths
from cohortlens.llm.queries import near_duplicate_groups
from cohortlens.llm.ragged import Ragged
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, words


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def all_links(texts, width, threshold):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    pairs = (
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] & shingles[b]
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def reference_components(texts, width, threshold):
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in all_links(texts, width, threshold):
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(get_shingles(text, width)), roots[doc_id])
        for doc_id, text in texts.items()
    )


def generate_near_duplicates(seed):
    """Generate texts by chaining small random edits, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = words(rng, 60)
    footer = words(rng, 12)
    texts = [
        rng.choices(vocabulary, k=length) for length in (1, 2, 5, 9, 20, 40, 70, 120)
    ]
    for _ in range(260):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([len(edited), rng.randint(0, len(edited))])
            edited[position : position + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(edited + footer if rng.random() < 0.1 else edited)
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "block_tokens"),
    [(4, 0.85, 65536), (5, 0.8, 700), (1, 0.6, 900)],
)
def test_components_and_links_match_brute_force(spark, width, threshold, block_tokens):
    texts = generate_near_duplicates(width)
    join = JaccardJoin(documents(spark, texts.items()), width, threshold, block_tokens)
    assert sorted(join.components().collect()) == reference_components(
        texts, width, threshold
    )
    representative_texts = {
        row.representative_id: texts[row.doc_id] for row in join.members().collect()
    }
    links = {
        (row.left_id, row.right_id): row.similarity for row in join.links().collect()
    }
    assert len(links) > 50
    assert links == pytest.approx(all_links(representative_texts, width, threshold))


def test_components_use_inclusive_threshold_and_handle_edge_cases(spark):
    tokens = [f"w{i}" for i in range(20)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:17])),
        (3, " ".join(tokens[4:])),
        (4, None),
        (5, " \n"),
        (6, " \n"),
        (7, "Été A"),
        (8, "été a"),
        (9, "Été\ta"),
        (9, "Été\ta"),
        (None, "été a"),
        (11, "first version"),
        (11, "second try"),
        (10, "second try"),
        (12, "first version"),
    ]
    actual = JaccardJoin(documents(spark, rows), 1, 0.85).components().collect()
    expected = [
        (1, 20, 1),
        (2, 17, 1),
        (3, 16, 3),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (7, 2, 7),
        (8, 2, 8),
        (9, 2, 7),
    ]
    expected += [
        (9, 2, 7),
        (None, 2, None),
        (10, 2, 10),
        (11, 2, 10),
        (11, 2, 10),
        (12, 2, 10),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_large_near_duplicate_cluster_skips_cross_block_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    base = words(rng, 150)
    rows = [
        (n, " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]]))
        for n in range(1500)
    ]
    visits, original_visits = [], JaccardJoin._visits
    monkeypatch.setattr(
        JaccardJoin,
        "_visits",
        lambda *args: visits.append(original_visits(*args)) or visits[-1],
    )
    components_df = JaccardJoin(
        documents(spark, rows), 4, 0.85, block_tokens=8000
    ).components()
    assert components_df.groupBy("component_id").count().collect() == [(0, 1500)]
    assert visits[0].isEmpty()


def test_prefix_extends_over_rare_tokens_and_stops_before_frequent_token():
    rare = np.full(100, 2)
    mixed = np.concatenate([np.full(23, 2), np.full(77, 10**6)])
    frequencies = Ragged.from_lengths(
        np.concatenate([rare, mixed]), np.array([100, 100])
    )
    prefix_lengths = compute_prefix_lengths(
        np.array([100, 100]), frequencies, Fraction(4, 5)
    )
    assert prefix_lengths["matches"].tolist() == [16, 3]
    assert prefix_lengths["probed"].tolist() == [36, 23]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(words(random.Random(0), 60))
    rows = [
        (3, text),
        (1, text + " more"),
        (1, text + " more"),
        (2, text.upper()),
        (4, None),
        (5, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        4,
        5,
        None,
    ]


def test_near_duplicate_groups_match_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(str(corpus_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, str(corpus_dir)), expected)
