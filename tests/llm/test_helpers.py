"""Tests for tokenisation, row numbering, sampling and connected components."""

import random
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.llm.blocks import cogroup_blocks, with_position
from cohortlens.llm.components import connected_components
from cohortlens.llm.sampling import bounded_sample
from cohortlens.llm.words import (
    iter_chunks,
    ngrams,
    plain_words,
    spaced_words,
    hash_words,
)
from cohortlens.session import temporary_settings


def split_and_decode(tokenise, texts):
    token_ids, vocabulary = tokenise(pa.array(texts, pa.string()))
    return [
        vocabulary.take(token_ids[row]).to_pylist() for row in range(len(token_ids))
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB É\t\n\x0b\x0c\r\x1c\x85\xa0\0😀", max_size=12),
        max_size=6,
    )
)
def test_spaced_words_splits_on_ascii_whitespace_and_lowercases_ascii_only(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("B", "b"))
        for text in texts
    ]
    assert split_and_decode(spaced_words, texts) == expected


def test_plain_words_normalises_case_punctuation_and_unicode_forms():
    texts = ["It’s  “ÉTÉ”—ﬁne, été!", None, "...", "你好ok"]
    nfd_word = unicodedata.normalize("NFD", "été")
    assert split_and_decode(plain_words, texts) == [
        ["it", "s", nfd_word, "fine", nfd_word],
        [],
        [],
        ["你", "好", "ok"],
    ]


def test_ngrams_respect_text_boundaries_and_word_order():
    hashes = ngrams(
        hash_words(*spaced_words(pa.array(["a b c a b c", "", "a b", "b a", "a b c"]))),
        3,
    )
    assert hashes.lengths.tolist() == [4, 0, 1, 1, 1]
    assert hashes[0][0] == hashes[0][3] == hashes[4][0]
    assert len(set(hashes.values)) == 5


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * 500, None, "y", "z" * 5000, "w"])
    chunks = [texts[chunk] for chunk in iter_chunks(texts, 1000)]
    assert len(chunks) > 1
    assert pa.concat_arrays(chunks) == texts


def test_positions_are_global_across_partitions(spark):
    df = spark.range(0, 200, numPartitions=3).selectExpr("id * 7 % 200 AS key")
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"},
    ):
        positions = with_position(df, ["key"], counted="key % 2 = 0").collect()
    assert dict(positions) == {key: (key + 1) // 2 for key in range(200)}


def test_cogroup_splits_skewed_probe_side_and_replicates_build_side(spark):
    build_df = spark.range(12).selectExpr("id", "id % 3 AS block")
    probe_df = spark.range(1000).selectExpr("id", "if(id < 990, 0L, 1L) AS block")

    def count_rows(build_rows, probe_rows):
        return pa.table({"hosts": [len(build_rows)], "guests": [len(probe_rows)]})

    counts_df = cogroup_blocks(
        build_df,
        probe_df,
        count_rows,
        "hosts long, guests long",
        visitor_id="id",
        weight="1",
        capacity=100,
    )
    build_counts, probe_counts = zip(*counts_df.collect())
    assert set(build_counts) == {4}
    assert sum(probe_counts) == 1000
    assert max(probe_counts) < 150


def test_sample_is_bounded_per_stratum_and_ignores_duplicates_and_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id) AS value", "if(id < 8990, 'big', 'small') AS kind"
    )
    sample = bounded_sample(df, 200, stratum="kind").collect()
    assert 180 <= sum(row.kind == "big" for row in sample) <= 200
    assert sum(row.kind == "small" for row in sample) == 10
    assert sorted(
        bounded_sample(df.distinct().repartition(5), 200, stratum="kind").collect()
    ) == sorted(sample)
    assert 50 <= bounded_sample(df, 200, size="10", max_size=500).count() <= 55


@pytest.mark.parametrize("edges_per_task", [60, 10_000])
def test_connected_components_handles_long_path_and_star_centred_on_max_id(
    spark, edges_per_task
):
    path = random.Random(0).sample(range(-50, 100), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (None, 600),
        (7, path[0]),
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))
    expected = {node: -50 for node in range(-49, 100)} | {
        node: 200 for node in (*range(201, 300), 999)
    }
    assert sorted(connected_components(edges_df, edges_per_task).collect()) == sorted(
        expected.items()
    )


def test_hashes_do_not_depend_on_the_batch():
    single, batched = (
        hash_words(*spaced_words(pa.array(texts)))
        for texts in (["b c"], ["c a", "b c"])
    )
    assert np.array_equal(single[0], batched[1])
