"""Test all five stages end to end on a corpus with known defects. The toxic words and password are fake test data."""

import random

import pytest

from corpus_pipeline import run
from tests.llm.corpus import words, write_corpus


def test_pipeline_removes_known_defects_and_keeps_all_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = words(rng, 500)
    toxic_words = words(rng, 6)
    benchmark_text = " ".join(words(rng, 25))
    texts = {n: " ".join(rng.choices(vocabulary, k=100)) for n in range(600)}
    toxic_ids = set(range(0, 600, 5))
    texts |= {
        n: f"{texts[n]} {' '.join(rng.sample(toxic_words, 3))}" for n in toxic_ids
    }
    texts |= {
        2: texts[1],
        3: f"{texts[1]} and a little more",
        6: f"{texts[6]} {benchmark_text}",
    }
    texts[7] = f"password=hunter22 {texts[7]}"
    # This document is kept because its only near-duplicate is dropped by an earlier stage.
    texts[11] = " ".join(texts[10].split()[:100])
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", "web", len(text)) for n, text in texts.items()],
        labels=[(n, int(n in toxic_ids)) for n in range(300)],
        benchmark=[(0, benchmark_text)],
    )
    mixed_rows = run(spark, corpus_dir).collect()
    actual = {row.doc_id: row.text for row in mixed_rows}
    expected = {n: text for n, text in texts.items() if n not in toxic_ids | {2, 3, 6}}
    assert actual == expected | {7: texts[7].replace("password=hunter22", "[ASSIGN]")}
    assert all(row.n_chars == len(row.text) and row.copy <= 2 for row in mixed_rows)
    assert len(mixed_rows) == pytest.approx(1.5 * len(actual), abs=2)
