"""Tests for block-max WAND against exhaustive scoring, and for detection of injected benchmark leaks."""

import random
from collections import Counter
from itertools import product
from math import log

import numpy as np
import pytest

from cohortlens.llm import decontamination
from cohortlens.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_items,
)
from cohortlens.llm.queries import benchmark_contamination, read_table
from cohortlens.llm.ragged import Ragged
from cohortlens.llm.wand import BlockMaxIndex
from tests.llm.corpus import BENCHMARK_SCHEMA, index_by_id, documents, table, words

ITEMS_SCHEMA = "item_id long, question string, answer string"


def get_nonzero_columns(matrix):
    rows, columns = np.nonzero(matrix)
    return Ragged.from_rows(columns, rows, len(matrix))


@pytest.mark.parametrize("block", [1, 3, 32])
@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_wand_matches_exhaustive_threshold_search(block, share):
    rng = np.random.default_rng(block)
    term_probs = 1 / np.arange(1, 81) ** 0.8
    weights = (rng.random((300, 80)) < term_probs) * rng.exponential(size=(300, 80))
    query_mask = rng.random((100, 80)) < 2 * term_probs * rng.random((100, 1))
    thresholds = share * weights.sum(axis=1)
    index = BlockMaxIndex(
        get_nonzero_columns(weights), weights[weights > 0], thresholds, block
    )
    queries = get_nonzero_columns(query_mask & weights.any(axis=0))
    hits = sorted(index.search(queries.holding(index.lists_of(queries.values))))
    scores = query_mask @ weights.T
    assert [list(hit[:2]) for hit in hits] == np.argwhere(scores >= thresholds).tolist()
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= thresholds])


def test_bm25_score_uses_statistics_from_all_shards(spark):
    items = ["a b c d e a", "a b x y z w v u", "a q r s t"]
    leaks = find_leaks(
        documents(spark, [(1, "A b, c d e a.")]),
        spark.createDataFrame(
            [(n, text, None) for n, text in enumerate(items)], ITEMS_SCHEMA
        ),
        LeakRules(term_words=1),
        shard_words=7,
    )

    def bm25_weight(term, tf):
        doc_freq = sum(term in item.split() for item in items)
        return (
            log(1 + (3.5 - doc_freq) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * 6 / (19 / 3)))
        )

    score = sum(bm25_weight(*entry) for entry in Counter(items[0].split()).items())
    assert leaks.drop("digest").collect() == [
        (1, 0, pytest.approx(score), 1.0, None, 6)
    ]


@pytest.mark.parametrize("term_words", [1, 2])
def test_flags_questions_answers_and_excerpts_but_not_incidental_overlap(
    spark, term_words
):
    rng = random.Random(0)
    question = words(rng, 24)
    answer = words(rng, 10)
    essay = words(rng, 400)
    items = [(0, " ".join(question), " ".join(answer)), (1, " ".join(essay), None)]
    items += [
        items[0],
        (2, "Who wrote the Iliad?", "Homer"),
        (3, "yes", "no"),
        (4, None, None),
    ]
    injected = {
        "whole": (question + answer, (0, 1.0, 1.0)),
        "shouted": ([f"{word.upper()}!!" for word in question + answer], (0, 1.0, 1.0)),
        "question": (question, (0, 1.0, 0.0)),
        "answer": (answer, (0, 0.0, 1.0)),
        "edited": (
            [word if pos % 6 else "other" for pos, word in enumerate(question)],
            (0, 20 / 24, 0.0),
        ),
        "excerpt": (essay[100:113], (1, 13 / 400, None)),
        "long": (essay, (1, 1.0, None)),
        "short": ("who wrote the iliad it was homer".split(), (2, 1.0, 1.0)),
        "unanswered": ("who wrote the iliad".split(), None),
        "phrase": (essay[100:112], None),
        "reversed": (question[::-1] + answer[::-1], None),
        "tiny": (["yes", "no"], (3, 1.0, 1.0)),
        "tiny and parted": (["yes", "or", "no"], None),
    }
    cases = [(name, offset) for name in injected for offset in (0, 25, 31, 63, 3000)]
    rows = enumerate(
        " ".join(words(rng, offset) + injected[name][0] + words(rng, offset % 7))
        for name, offset in cases
    )
    rules = LeakRules(term_words=term_words)
    results = index_by_id(
        flag_contaminated(
            documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA), rules
        )
    )
    for n, (name, offset) in enumerate(cases):
        row = results[n]
        evidence = (
            (row.item_id, row.question_overlap, row.answer_overlap)
            if row.contaminated
            else None
        )
        assert (evidence, row.n_items) == (injected[name][1], row.contaminated), (
            name,
            offset,
        )


def reference_leak_evidence(question, answer, text, rules):
    """Return the overlaps and matched word count for one tokenised item and document, or None if there is no leak."""

    def occurs_in_text(start, stop):
        return f" {' '.join(item[start:stop])} " in f" {' '.join(text)} "

    item = question + answer
    parts = (range(len(question)), range(len(question), len(item)))
    run_length = min(rules.run_words, len(item))
    spans = [
        range(start, start + run_length) for start in range(len(item) - run_length + 1)
    ]
    spans += [part for part in parts if 0 < len(part) < rules.run_words <= len(item)]
    matched = {
        pos for span in spans if occurs_in_text(span.start, span.stop) for pos in span
    }
    counts = [len(matched & set(part)) for part in parts]
    overlap_met = [
        100 * count >= round(100 * rules.min_overlap) * len(part)
        for count, part in zip(counts, parts)
    ]
    has_leaked_part = any(
        is_met and count >= rules.part_words
        for is_met, count in zip(overlap_met, counts)
    )
    if all(overlap_met) or has_leaked_part or len(matched) >= rules.excerpt_words:
        return *(
            count / len(part) if part else None for count, part in zip(counts, parts)
        ), len(matched)
    return None


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(term_words=3, stride=5)],
    ids=["usual", "short passages"],
)
def test_leaks_match_reference_at_any_offset(spark, monkeypatch, rules):
    rng = random.Random(0)
    vocabulary = words(rng, 150)
    sizes = [
        (1, 0),
        (1, 1),
        (3, 1),
        (3, 2),
        (4, 4),
        (5, 5),
        (6, 1),
        (2, 9),
        (0, 7),
        (12, 10),
        (40, 0),
    ]
    items = [
        [rng.choices(vocabulary[: 3 + 9 * n], k=count) for count in counts]
        for n, counts in enumerate(sizes)
    ]
    essay, texts = items[-1][0], []
    for offset in range(64):
        texts.append(words(rng, offset) + items[5][0] + words(rng, 40) + items[5][1])
        texts.append(
            words(rng, offset)
            + essay[:6]
            + words(rng, 70)
            + essay[10:16]
            + words(rng, 70)
            + essay[30:36]
        )
        for question, answer in items:
            tokens = question + answer
            fragments = [
                question,
                answer,
                *(
                    tokens[pos : pos + rng.randint(4, 9)]
                    for pos in range(0, len(tokens), 3)
                ),
            ]
            gaps = (rng.choices(vocabulary, k=rng.choice([0, 1, 70])) for _ in range(3))
            texts.append(
                words(rng, offset)
                + [word for gap in gaps for word in rng.choice(fragments) + gap]
            )
    scan_calls = []
    original_scan = decontamination._scan
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    benchmark = spark.createDataFrame(
        [(n, *map(" ".join, item)) for n, item in enumerate(items)], ITEMS_SCHEMA
    )
    leaks = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark, rules
    ).drop("digest", "score")
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (row, n, *leak)
        for (row, text), (n, item) in pairs
        if (leak := reference_leak_evidence(*item, text, rules))
    ]
    assert sorted(leaks.collect()) == expected
    assert len({leak[1] for leak in expected}) == len(items) and len(scan_calls) == 1


def test_drops_all_duplicates_of_contaminated_text_regardless_of_id(spark):
    leak = "one two three four five six. Seven"
    rows = [
        (1, leak),
        (1, leak),
        (None, leak),
        (1, "clean"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    items = split_items(spark.createDataFrame(table([(None, leak)], BENCHMARK_SCHEMA)))
    assert Counter(
        row[:2] for row in drop_contaminated(documents(spark, rows), items).collect()
    ) == Counter(rows[3:])


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = [
        "One. Is it two? Yes, it is.\n",
        "Q: sum?\nAnswer: 4",
        "No full stop",
        None,
    ]
    items = sorted(
        split_items(
            spark.createDataFrame(table(enumerate(texts), BENCHMARK_SCHEMA))
        ).collect()
    )
    expected = [
        ("One. Is it two? ", "Yes, it is.\n"),
        ("Q: sum?\nAnswer: ", "4"),
        ("No full stop", ""),
        (None, None),
    ]
    assert [row[1:] for row in items] == expected


def test_report_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalise(text):
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )

    path = str(data_dir / "sf0.01")
    items = [
        normalise(row.text) for row in read_table(spark, path, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalise(row.text)
        for row in read_table(spark, path, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, path).collect()
    } == expected


def test_item_preparation_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    original_materialise = decontamination.materialise
    python_eval_counts = []

    def materialise_spy(df):
        df.explain()
        python_eval_counts.append(capsys.readouterr().out.count("ArrowEvalPython"))
        return original_materialise(df)

    monkeypatch.setattr(decontamination, "materialise", materialise_spy)
    items = spark.sql(
        "SELECT 1L AS item_id, 'one two three' AS question, 'four five' AS answer"
    )
    texts = spark.sql("SELECT 7L AS doc_id, 'one two three four five' AS text")
    assert [
        (leak.doc_id, leak.matched_words) for leak in find_leaks(texts, items).collect()
    ] == [(7, 5)]
    assert max(python_eval_counts) == 1
