"""Tests for language identification and toxicity classification, including accuracy on held-out texts."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import language, toxicity
from cohortlens.llm.ftrl import FtrlOptimiser, fit_temperature, softmax
from cohortlens.llm.language import fit_language_model, identify_language, ngram_counts
from cohortlens.llm.positive_unlabelled import Examples, fit_weights, risk_gradient
from cohortlens.llm.queries import document_languages, read_table, toxicity_scores
from cohortlens.llm.ragged import Ragged
from cohortlens.llm.sampling import bounded_sample
from cohortlens.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_from_labels,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import index_by_id, documents, words, write_corpus

ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "el": "αβγδεζηθ"}


@pytest.mark.parametrize("piece", [7, 1 << 20])
def test_ngram_counts_match_reference_for_any_chunk_size(monkeypatch, piece):
    monkeypatch.setattr(language, "_PIECE_CHARACTERS", piece)
    texts = ["Banana\nbandana 😀😀😀", None, "É"]
    hashes, counts = ngram_counts(pa.array(texts))
    for row, text in enumerate(texts):
        padded = f" {(text or '').lower()} ".replace("\n", " ")
        expected = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(hashes.holding(counts)[row]) == sorted(expected.values())


def test_elastic_net_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    classes = rng.integers(3, size=600)
    columns = Ragged.from_lengths(
        np.column_stack([classes, rng.integers(3, 200, size=600)]).ravel(),
        np.full(600, 2),
    )
    weights = FtrlOptimiser(l1=1.5).fit(
        columns, columns.holding(np.ones(1200)), classes, (3, 200)
    )
    assert weights[:, :3].argmax(axis=0).tolist() == [0, 1, 2]
    assert not weights[:, 3:].any()


def test_sparse_optimiser_matches_dense_reference():
    rng = np.random.default_rng(0)
    optimiser = FtrlOptimiser(steps=40, batch_rows=5)
    dense = rng.random((30, 12)) * (rng.random((30, 12)) < 0.3)
    classes = rng.integers(3, size=30)
    columns = Ragged.from_rows(*np.nonzero(dense)[::-1], 30)
    z, n = np.zeros((12, 3)), np.zeros((12, 3))

    def ftrl_weights():
        inverse_rate = (optimiser.beta + np.sqrt(n)) / optimiser.alpha + optimiser.l2
        return np.where(
            np.abs(z) <= optimiser.l1,
            0,
            -(z - np.sign(z) * optimiser.l1) / inverse_rate,
        )

    for rows in np.resize(np.random.default_rng(0).permutation(30), (40, 5)):
        grad = dense[rows].T @ (
            softmax(dense[rows] @ ftrl_weights()) - np.eye(3)[classes[rows]]
        )
        z, n = (
            z
            + grad
            - (np.sqrt(n + grad**2) - np.sqrt(n)) / optimiser.alpha * ftrl_weights(),
            n + grad**2,
        )
    weights = optimiser.fit(
        columns, columns.holding(dense[dense > 0]), classes, (3, 12)
    )
    assert weights.any() and weights.T == pytest.approx(ftrl_weights(), abs=1e-4)


def test_learns_language_with_rare_ngrams_in_large_vocabulary(spark):
    rng = random.Random(0)
    han_chars = "".join(map(chr, range(0x4E00, 0x6000)))
    passages = ["".join(rng.choices(han_chars, k=1500)) for _ in range(40)]
    greek = [" ".join(words(rng, 30, ALPHABETS["el"])) for _ in range(3)]
    rows = [(0, f"{passage} {n}", "zh") for passage in passages for n in range(4)] + [
        (0, text, "el") for text in greek
    ]
    model = fit_language_model(
        documents(spark, rows), optimiser=FtrlOptimiser(l1=0, steps=30)
    )
    assert model.weights.shape[1] > 80_000
    assert (
        model.vectoriser.columns[ngram_counts(pa.array(greek))[0].values] >= 0
    ).all()
    assert (
        model.predict(pa.array([" ".join(words(rng, 9, ALPHABETS["el"]))]))[0][
            "lang_pred"
        ].as_py()
        == "el"
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 4))
    classes = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, classes) == pytest.approx(3, rel=0.1)


def test_learns_rare_language_and_predicts_from_full_text(spark):
    rng = random.Random(0)
    langs = ["aa"] * 400 + ["bb"] * 40 + ["el"] * 3
    rows = [
        (n, " ".join(words(rng, 30, ALPHABETS[lang])), lang)
        for n, lang in enumerate(langs)
    ]
    model = fit_language_model(
        documents(spark, [*rows, (-1, None, "zz"), (-2, "zzz", None)]), sample_rows=150
    )
    assert model.languages == ("aa", "bb", "el")
    texts = [" ".join(words(rng, 12, alphabet)) for alphabet in ALPHABETS.values()]
    texts += [
        " ".join(
            words(rng, 30, ALPHABETS["aa"]) + words(rng, 200_000, ALPHABETS["bb"])
        ),
        None,
        "",
        "12 + 3 = 😀",
    ]
    results = sorted(
        identify_language(documents(spark, enumerate(texts)), model)
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in results] == [
        "aa",
        "bb",
        "el",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert all(0.5 < row.score <= 1 for row in results[:4]) and not any(
        row.score for row in results[4:]
    )


def test_held_out_language_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = index_by_id(read_table(spark, str(data_dir / "sf0.01"), "documents"))
    predictions = index_by_id(document_languages(spark, str(data_dir / "sf0.01")))
    held_out = {doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 4 == 2}
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == held_out
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == docs[doc_id].lang for doc_id in held_out]
        )
        >= 0.98
    )
    relabelled = [
        (row.doc_id, row.text, "xx" if row.doc_id in held_out else row.lang)
        for row in docs.values()
    ]
    assert (
        index_by_id(
            document_languages(
                spark, write_corpus(tmp_path, documents=relabelled[::-1])
            )
        )
        == predictions
    )


def test_risk_gradient_switches_to_ascent_when_negative_risk_is_below_zero():
    positives = Examples(
        Ragged.from_lengths(np.array([0, 0, 1]), np.array([1, 2])), np.array([0.5, 1])
    )
    unlabelled = Examples(
        Ragged.from_lengths(np.array([1]), np.array([0, 1, 0, 0])),
        np.array([0.1, 0.2, 0.3, 2]),
    )

    def negative_risk(weights):
        return (
            unlabelled.scores(weights).mean() - 0.3 * positives.scores(weights).mean()
        )

    def risk(weights):
        return 0.3 * (1 - positives.scores(weights)).mean() + negative_risk(weights)

    def numeric_grad(func, weights):
        return [
            (func(weights + step) - func(weights - step)) / 2e-6
            for step in 1e-6 * np.eye(4)
        ]

    baseline = np.array([0.5, 0.2, 0.1, -1])
    overfit = np.array([6, 0, 0.1, -4])
    assert negative_risk(overfit) < 0 < negative_risk(baseline)
    assert risk_gradient(positives, unlabelled, 0.3, baseline) == pytest.approx(
        numeric_grad(risk, baseline)
    )
    assert -risk_gradient(positives, unlabelled, 0.3, overfit) == pytest.approx(
        numeric_grad(negative_risk, overfit)
    )


def test_positive_unlabelled_scores_match_dense_reference():
    rng = np.random.default_rng(1)
    prior = 0.25
    l1 = 0.03
    is_toxic = np.arange(120) % 4 == 0
    dense = rng.random((120, 6)) < np.outer(is_toxic, [0.6, 0.5, 0.4, 0, 0, 0]) + [
        0,
        0.02,
        0,
        0.2,
        0.2,
        0.2,
    ]
    exposure = rng.random(120)
    subsets = (np.flatnonzero(is_toxic)[::2], np.arange(120))
    weights, dropout_rng = np.array(
        [*[0.5] * 6, 0, np.log(prior / (1 - prior))]
    ), np.random.default_rng(0)
    first_moment = second_moment = 0

    def compute_loss_and_grad(rows):
        masked = dense[rows].astype(float)
        masked[masked > 0] = dropout_rng.random(dense[rows].sum()) >= 0.5
        design_matrix = np.column_stack([masked, -exposure[rows], np.ones(len(rows))])
        scores = 1 / (1 + np.exp(-design_matrix @ weights))
        return scores.mean(), design_matrix.T @ (scores * (1 - scores)) / len(rows)

    for step in range(1, 401):
        (positive_loss, positive_grad), (unlabelled_loss, unlabelled_grad) = map(
            compute_loss_and_grad, subsets
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if unlabelled_loss >= prior * positive_loss
            else -negative_grad
        )
        grad[:6] += l1 * prior / len(subsets[0])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - 0.15 * (1.1 - step / 400) * update, [*[0] * 7, -np.inf]
        )

    sparse = [
        Examples(
            Ragged.from_rows(*np.nonzero(dense[rows])[::-1], len(rows)), exposure[rows]
        )
        for rows in subsets
    ]
    expected = 1 / (
        1 + np.exp(-np.column_stack([dense, -exposure, np.ones(120)]) @ weights)
    )
    assert sparse[1].scores(
        fit_weights(*sparse, prior, np.full(6, 0.5), l1)
    ) == pytest.approx(expected, abs=1e-6)


def test_learns_large_toxic_vocabulary_and_estimates_class_prior(spark):
    rng = random.Random(0)
    # The "insults" are synthetic random strings: 800 are common and 200 are less frequent.
    vocabulary = words(rng, 300)
    insults = [f"{word}ωψφχ" for word in words(rng, 1000, "αβγδεζηθικλμνξοπρστυ")]

    def make_text(*extra_words):
        return " ".join([*rng.choices(vocabulary, k=8), *extra_words])

    toxic = [
        make_text(insult)
        for i, insult in enumerate(insults)
        for _ in range(10 if i < 800 else 6)
    ]
    corpus = documents(spark, enumerate(toxic + [make_text() for _ in range(40_000)]))
    model = fit_from_labels(
        corpus, spark.range(len(toxic)).selectExpr("id AS doc_id", "1 AS toxic")
    )
    assert model.prior == pytest.approx(9200 / 49_200, rel=0.1)
    assert (
        model.score(pa.array(list(map(make_text, insults[800:])))).to_numpy()
        >= THRESHOLD
    ).mean() >= 0.9
    assert (
        model.score(pa.array([make_text() for _ in range(200)])).to_numpy() < THRESHOLD
    ).all()


def test_learns_toxicity_without_negative_labels(spark):
    rng = random.Random(0)
    # The "insults" are synthetic random strings.
    vocabulary = words(rng, 400)
    insults = words(rng, 8)

    def make_text(is_toxic, length=60):
        return " ".join(
            rng.choices(vocabulary, k=length) + rng.sample(insults, 3 * is_toxic)
        )

    unlabelled = [(n, make_text(n % 5 == 0)) for n in range(1500)]
    positives_df = documents(spark, unlabelled[::15])
    model = fit_toxicity_model(
        positives_df, documents(spark, [*unlabelled, (-1, None)]), prior=0.2
    )
    unseen = [(n, make_text(n % 2)) for n in range(200)] + [
        (200, None),
        (201, make_text(True, 100_000)),
        (202, ""),
    ]
    scored = sorted(
        score_toxicity(documents(spark, unseen), model)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert [row.predicted for row in scored] == [n % 2 for n in range(203)]
    assert all(0 <= row.score <= 1 for row in scored)
    clean_rows = drop_toxic(documents(spark, unseen), model).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        row.doc_id for row in scored if not row.predicted
    ]


def test_detects_unseen_inflections_of_short_stems(spark):
    rng = random.Random(0)
    # The stems of these "insults" are synthetic.
    vocabulary = words(rng, 400)
    stems = ["жзк", "qxz", "ωψφχ"]

    def make_text(is_toxic):
        insults = [rng.choice(stems) + suffix for suffix in words(rng, 2 * is_toxic)]
        return " ".join(rng.choices(vocabulary, k=60) + insults)

    unlabelled = [(n, make_text(n % 5 == 0)) for n in range(1000)]
    model = fit_toxicity_model(
        documents(spark, unlabelled[::15]), documents(spark, unlabelled), prior=0.2
    )
    clean_df = drop_toxic(
        documents(spark, [(n, make_text(n % 2)) for n in range(100)]), model
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 100, 2))


@pytest.mark.parametrize(
    ("ending", "labelled"), [("", 1500), ("", 1000), (" {}", 1500)]
)
def test_drops_heavily_duplicated_toxic_text(spark, ending, labelled):
    rng = random.Random(0)
    # The "insults" are synthetic random strings.
    vocabulary = words(rng, 400)
    insults = words(rng, 4)
    texts = [
        " ".join(rng.choices(vocabulary, k=60) + [insults[n % 4]] * (n % 5 == 0))
        for n in range(1000)
    ]
    texts += [texts[0] + ending.format(n) for n in range(500)]
    labels = [(n, int(n % 5 == 0 or n >= 1000)) for n in range(0, labelled, 3)]
    corpus = documents(spark, enumerate(texts))
    model = fit_from_labels(
        corpus, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    clean_ids = sorted(row.doc_id for row in drop_toxic(corpus, model).collect())
    assert len(clean_ids) == 800
    assert clean_ids == [n for n in range(1000) if n % 5]


def test_feature_selection_uses_full_corpus_regardless_of_training_sample_size(spark):
    rng = random.Random(0)
    # The "insults" are synthetic random strings.
    vocabulary = words(rng, 100)
    insults = words(rng, 20)
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=20) + [insults[n % 20]] * (n < 100)))
        for n in range(1000)
    ]
    positives_df = documents(spark, rows[:100])
    corpus = documents(spark, rows)
    sampled_model, full_model = (
        fit_toxicity_model(positives_df, corpus, 0.1, sample_rows=size)
        for size in (10, 1000)
    )
    sample = (
        bounded_sample(positives_df.select("text"), 10)
        .toArrow()["text"]
        .combine_chunks()
    )
    expected = full_model.features[
        np.unique(toxicity._build_examples(sample, full_model.features).features.values)
    ]
    assert len(expected) > 0
    assert sampled_model.features.tolist() == expected.tolist()


def test_learns_rare_insult_in_large_vocabulary(spark):
    rng = random.Random(0)
    # The "insults" are synthetic. Each of the 80,000 non-toxic words occurs in more positive examples than "ωψφχ".
    passages = [" ".join(f"{word}ing" for word in words(rng, 2000)) for _ in range(40)]
    toxic = [f"{passages[n % 40]} жзк {n}" for n in range(200)] + [
        f"ωψφχ {n}" for n in range(4)
    ]
    clean = [f"{passages[n % 40]} {n}" for n in range(240)] + [
        f"hello {n}" for n in range(1600)
    ]
    positives_df = documents(spark, enumerate(toxic))
    corpus = documents(spark, enumerate(toxic + clean))
    model = fit_toxicity_model(
        positives_df, corpus, prior=len(toxic) / len(toxic + clean)
    )
    unseen_df = documents(
        spark, enumerate(["well ωψφχ", "well hello", f"{passages[0]} жзк", passages[0]])
    )
    assert sorted(row.doc_id for row in drop_toxic(unseen_df, model).collect()) == [
        1,
        3,
    ]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    path = str(data_dir / "sf0.1")
    eval_df = (
        toxicity_scores(spark, path)
        .where("held_out")
        .join(read_table(spark, path, "labels"), "doc_id")
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in eval_df.collect())
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_toxicity_scores_ignore_held_out_and_negative_labels(spark, data_dir, tmp_path):
    path = str(data_dir / "sf0.01")
    scores = index_by_id(toxicity_scores(spark, path))
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = read_table(spark, path, "labels").collect()
    flipped = [(row.doc_id, row.toxic ^ scores[row.doc_id].held_out) for row in labels]
    flipped = [label for label in flipped if label[1]]
    texts = [row[:2] for row in read_table(spark, path, "documents").collect()]
    assert (
        index_by_id(
            toxicity_scores(
                spark, write_corpus(tmp_path, documents=texts[::-1], labels=flipped)
            )
        )
        == scores
    )
