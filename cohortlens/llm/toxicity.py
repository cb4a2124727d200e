"""Toxicity scoring with positive-unlabelled learning. Training needs no texts labelled as non-toxic.

A text is represented by its words and their stems (prefixes of three to seven letters), so inflections can share a
weight. Each yields up to three features: present, dense and recurring. An isolated word can therefore carry less weight
in a long text than in a short one. Features are counted over all confirmed and unlabelled texts, and those that are
significantly more frequent in the confirmed texts are selected. The same counts are used to estimate the class prior,
and the weights are fitted with the non-negative risk in `positive_unlabelled`. Training texts are deduplicated so that
duplicates cannot inflate the background frequency of toxic terms. Scoring is a map-only scan of the full texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit

from cohortlens.llm.batches import apply_text_udf, sanitize_utf8
from cohortlens.llm.positive_unlabelled import Examples, fit_weights
from cohortlens.llm.ragged import Ragged, run_start_mask
from cohortlens.llm.sampling import bounded_sample
from cohortlens.llm.words import HASH_MULTIPLIER, iter_chunks, hash_strings, plain_words
from cohortlens.operators.frames import extend, scalar, summarise, union
from cohortlens.operators.placement import as_lookup, materialise

THRESHOLD = 0.7

_STEM_LENGTHS = np.arange(3, 8)
_TYPICAL_DISTINCT_WORDS = 256
_CHUNK_BYTES = 1 << 21

# Minimum count and minimum share of a text's words for each feature level: present, dense and recurring.
_LEVEL_MIN_COUNTS = np.array([1, 1, 2])
_LEVEL_MIN_SHARES = np.array([0, 1 / 128, 1 / 512])
# A feature is the hash of a word or stem, with the level stored in these bits.
_LEVEL_BITS = 0b11
# Sentinel feature for the total text count. No level sets both bits, so it cannot collide with a real feature.
_ALL_TEXTS_FEATURE = _LEVEL_BITS

# Feature selection thresholds: minimum precision for toxicity, and minimum log-likelihood ratio against chance.
_MIN_PRECISION = 0.5
_MIN_EVIDENCE = 3.0

# The prior uses features whose ratio's upper bound, at this many standard errors, is within this factor of the lowest.
_RATIO_ERRORS = 3.0
_RATIO_SLACK = 1.5
# Toxic texts are assumed to be a minority, so that a text with no evidence is classified as non-toxic.
_MAX_ESTIMATE = 0.45


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: its sorted feature hashes, the weights for `Examples.scores`, and the class prior."""

    features: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text."""
        return pa.array(_build_examples(texts, self.features).scores(self.weights))


class _SplitSizes(NamedTuple):
    """The number of texts in each of the two splits, per table. Texts are assigned to a split by hash."""

    confirmed: list[int]
    unlabelled: list[int]


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float | None = None,
    sample_rows: int = 20_000,
    sample_characters: int = 64_000_000,
    l1: float = 0.03,
    holds_confirmed: bool = False,
) -> ToxicityModel:
    """Fit a model on the `text` of both tables. Confirmed texts should be representative of the toxic unlabelled ones.

    `prior` is the fraction of distinct unlabelled texts that are toxic, and is estimated by default. Set
    `holds_confirmed` if the unlabelled table includes the confirmed texts; their share is then a floor on the estimate.

    Prior estimation and feature selection use all distinct texts. The weights are fitted on a sample from each table of
    at most `sample_rows` distinct, untruncated texts, capped at about `sample_characters` in total. Every informative
    feature in the confirmed sample gets a weight. Null text is treated as empty. If either table is empty, the model
    scores every text with the prior.
    """
    confirmed = materialise(confirmed.select(_text_or_empty().alias("text")).distinct())
    unlabelled = unlabelled.select(_text_or_empty().alias("text"))
    confirmed_sample, unlabelled_sample = (
        bounded_sample(df, sample_rows, size="length(text)", max_size=sample_characters)
        for df in (confirmed, unlabelled)
    )
    counts = _aggregate_feature_counts(
        confirmed, _deduplicate_texts(unlabelled), confirmed_sample
    )
    totals = (
        counts.where(f"feature = {_ALL_TEXTS_FEATURE}")
        .select("seen", "overall")
        .collect()
    )
    sizes = _SplitSizes(*totals[0]) if totals else _SplitSizes([0, 0], [0, 0])
    if prior is None:
        min_prior = (
            sum(sizes.confirmed) / max(sum(sizes.unlabelled), 1)
            if holds_confirmed
            else 0.0
        )
        prior = max(_estimate_prior(counts, sizes), min_prior)
    features, evidence = _select_features(counts, sizes, prior)
    examples = _collect_examples(confirmed_sample, features), _collect_examples(
        unlabelled_sample, features
    )
    return ToxicityModel(
        features,
        fit_weights(*examples, prior, evidence / evidence.max(initial=1), l1),
        prior,
    )


def fit_from_labels(
    documents: DataFrame, labels: DataFrame, prior: float | None = None
) -> ToxicityModel:
    """Fit a model on all documents, using those with `toxic` = 1 in `labels` as the confirmed set.

    Other labels are ignored, so `labels` may contain only toxic rows or over-represent them. Null ids are ignored, and
    a text is considered toxic if any of its labels is toxic.
    """
    toxic_ids = as_lookup(labels.where("int(toxic) = 1").select("doc_id").distinct())
    return fit_toxicity_model(
        documents.join(toxic_ids, "doc_id", "left_semi"),
        documents,
        prior,
        holds_confirmed=True,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` from 0 to 1 for the full `text`, and `predicted`, which is 1 at or above the threshold.

    Null or empty text is scored as having no features. All rows, including duplicates, are preserved, and only existing
    columns with those two names are overwritten. Empty input gives empty output.
    """
    scored = documents.withColumn(
        "score", apply_text_udf(model.score, "double", _CHUNK_BYTES)
    )
    return extend(scored, predicted=f"int(score >= {threshold}D)")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would predict to be toxic, leaving the schema unchanged."""
    return documents.where(
        apply_text_udf(model.score, "double", _CHUNK_BYTES) < threshold
    )


def _text_or_empty() -> Column:
    return coalesce(sanitize_utf8(), lit(""))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate on `text`. Only texts with a duplicate digest are compared, so the rest avoid that shuffle."""
    hashed = extend(texts, digest="xxhash64(text)")
    dup_digests = as_lookup(
        summarise(hashed, ["digest"], copies="count(*)")
        .where("copies > 1")
        .select("digest")
    )
    unique, duplicates = (
        hashed.join(dup_digests, "digest", how).select("text")
        for how in ("left_anti", "left_semi")
    )
    return union([unique, duplicates.distinct()])


def _hash_word_forms(vocabulary: pa.Array) -> Ragged:
    """Hash each word and its stems. A single cumulative hash over the letters yields all stem hashes."""
    max_len = _STEM_LENGTHS[-1]
    letters = (
        vocabulary.to_numpy(zero_copy_only=False)
        .astype(f"U{max_len}")
        .view(np.uint32)
        .reshape(-1, max_len)
    )
    stem_hashes = (
        (letters * np.full(max_len, HASH_MULTIPLIER).cumprod())
        .cumsum(axis=1)
        .view(np.int64)
    )
    form_hashes = np.column_stack(
        [hash_strings(vocabulary), stem_hashes[:, _STEM_LENGTHS - 1]]
    )
    has_form = pc.utf8_length(vocabulary).to_numpy()[:, None] >= (0, *_STEM_LENGTHS)
    return Ragged.from_lengths(
        form_hashes[has_form] & ~_LEVEL_BITS, has_form.sum(axis=1)
    )


def _find_hash_indices(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `known_hashes`, or -1 if it is missing."""
    return pc.index_in(hashes, pa.array(known_hashes)).fill_null(-1).to_numpy()


def _extract_features(
    words: Ragged, form_hashes: Ragged, target_hashes: np.ndarray
) -> Ragged:
    """Extract each text's features in ascending order, limited to word forms in the sorted `target_hashes`."""
    indices = _find_hash_indices(form_hashes.values, target_hashes)
    matches = form_hashes.holding(indices).where(indices >= 0).take(words.values)
    matches = Ragged(matches.values, matches.offsets[words.offsets])
    pairs, counts = np.unique(
        matches.rows * len(target_hashes) + matches.values, return_counts=True
    )
    rows, indices = np.divmod(pairs, max(len(target_hashes), 1))
    min_counts = np.maximum(
        _LEVEL_MIN_COUNTS, words.lengths[:, None] * _LEVEL_MIN_SHARES
    )
    pair_indices, levels = np.nonzero(counts[:, None] >= min_counts[rows])
    return Ragged.from_rows(
        target_hashes[indices[pair_indices]] + levels, rows[pair_indices], len(words)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each `feature`'s document frequency per chunk, in total (`texts`) and in the second split (`second`).

    Every text counts toward `_ALL_TEXTS_FEATURE`.
    """
    for batch in batches:
        split_ids = batch["half"].to_numpy()
        yield pa.record_batch(
            {
                "feature": [_ALL_TEXTS_FEATURE],
                "texts": [len(batch)],
                "second": [split_ids.sum()],
            }
        )
        for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
            words, vocabulary = plain_words(batch["text"][chunk])
            form_hashes = _hash_word_forms(vocabulary)
            text_features = _extract_features(
                words, form_hashes, np.sort(pc.unique(form_hashes.values))
            )
            features, text_counts = np.unique(text_features.values, return_counts=True)
            second_features = np.sort(
                text_features.values[
                    np.repeat(split_ids[chunk] == 1, text_features.lengths)
                ]
            )
            second_counts = np.diff(
                np.searchsorted(second_features, features), append=len(second_features)
            )
            yield pa.record_batch(
                {"feature": features, "texts": text_counts, "second": second_counts}
            )


def _build_examples(texts: pa.Array, features: np.ndarray) -> Examples:
    words, vocabulary = plain_words(texts)
    target_hashes = features & ~_LEVEL_BITS
    text_features = _extract_features(
        words,
        _hash_word_forms(vocabulary),
        target_hashes[run_start_mask(target_hashes)],
    )
    indices = _find_hash_indices(text_features.values, features)
    exposure = np.log1p(
        words.distinct(len(vocabulary)).lengths / _TYPICAL_DISTINCT_WORDS
    )
    return Examples(text_features.holding(indices).where(indices >= 0), exposure)


def _aggregate_feature_counts(
    confirmed: DataFrame, unlabelled: DataFrame, sample: DataFrame
) -> DataFrame:
    """Aggregate document frequencies for each `feature` that occurs in more than one confirmed text.

    `seen` and `overall` hold the confirmed and unlabelled counts per split. `sampled` flags features found in `sample`.
    """
    split_dfs = (
        extend(texts, half="xxhash64(text, 'half') & 1")
        for texts in (confirmed, unlabelled, sample)
    )
    partial_counts = union(
        extend(
            texts.mapInArrow(_count_features, "feature long, texts long, second long"),
            side=str(side),
        )
        for side, texts in enumerate(split_dfs)
    )
    seen_expr, overall_expr = (
        f"array(sum(if(side = {side}, texts - second, 0)), sum(if(side = {side}, second, 0)))"
        for side in (0, 1)
    )
    counts = summarise(
        partial_counts,
        ["feature"],
        seen=seen_expr,
        overall=overall_expr,
        sampled="bool_or(side = 2)",
    )
    return materialise(
        counts.where(f"seen[0] + seen[1] > 1 OR feature = {_ALL_TEXTS_FEATURE}")
    )


def _filter_enriched_features(
    counts: DataFrame, seen: str, overall: str, n_confirmed: str, n_unlabelled: str
) -> DataFrame:
    """Keep the features that are significantly more frequent in confirmed texts, adding an `evidence` score.

    The added `ratio` is a feature's frequency in unlabelled texts divided by its frequency in confirmed texts.
    """
    expected = f"double({n_confirmed}) * ({overall} + 1) / ({n_unlabelled} + 1)"
    with_ratio = extend(
        counts.where(f"feature != {_ALL_TEXTS_FEATURE}"),
        ratio=f"try_divide({expected}, {seen})",
    )
    with_evidence = extend(with_ratio, evidence=f"({seen}) * (ratio - 1 - ln(ratio))")
    return with_evidence.where(f"ratio < 1 AND evidence >= {_MIN_EVIDENCE}D")


def _estimate_prior(counts: DataFrame, sizes: _SplitSizes) -> float:
    """Estimate the fraction of unlabelled texts that are toxic, or return 0 if no feature is enriched.

    The frequency ratio equals that fraction for a feature exclusive to toxic texts, and is higher for any other, so the
    minimum ratio is the prior (Blanchard, Lee and Scott, "Semi-supervised novelty detection", 2010). The minimum of
    many noisy ratios is biased low, so features are selected on each split and evaluated on the other.
    """
    confirmed_sizes, unlabelled_sizes = (
        f"array({first}L, {second}L)" for first, second in sizes
    )
    by_split = extend(counts, half="explode(array(0, 1))")
    enriched = _filter_enriched_features(
        by_split,
        "seen[half]",
        "overall[half]",
        f"{confirmed_sizes}[half]",
        f"{unlabelled_sizes}[half]",
    )
    with_bound = extend(
        enriched, bound=f"ratio * exp({_RATIO_ERRORS}D / sqrt(seen[half]))"
    )
    min_bounds = broadcast(summarise(with_bound, ["half"], lowest="min(bound)"))
    selected = with_bound.join(min_bounds, "half").where(
        f"bound <= {_RATIO_SLACK}D * lowest"
    )
    unlabelled_freq, confirmed_freq = (
        f"sum(try_divide({count_col}[1 - half], {size}[1 - half]))"
        for count_col, size in (
            ("overall", unlabelled_sizes),
            ("seen", confirmed_sizes),
        )
    )
    return min(
        scalar(
            selected, f"coalesce(try_divide({unlabelled_freq}, {confirmed_freq}), 0)"
        ),
        _MAX_ESTIMATE,
    )


def _select_features(
    counts: DataFrame, sizes: _SplitSizes, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features that are predictive of toxicity, and their evidence scores.

    Only features in the confirmed sample can receive a weight, so the sample bounds how many reach the driver.
    """
    enriched = _filter_enriched_features(
        counts,
        "seen[0] + seen[1]",
        "overall[0] + overall[1]",
        *(f"{sum(size)}L" for size in sizes),
    )
    selected = enriched.where(
        f"sampled AND {prior!r}D >= {_MIN_PRECISION}D * ratio"
    ).select("feature", "evidence")
    table = selected.toArrow().sort_by("feature")
    return table["feature"].to_numpy(), table["evidence"].to_numpy()


def _collect_examples(sample: DataFrame, features: np.ndarray) -> Examples:
    """Featurise a bounded sample and collect the examples in a deterministic order."""

    def featurise(texts: pa.Array) -> pa.StructArray:
        examples = _build_examples(texts, features)
        indices = examples.features.to_arrow().cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [indices, pa.array(examples.exposure)], ["features", "exposure"]
        )

    examples_df = sample.withColumn(
        "example", apply_text_udf(featurise, "features array<int>, exposure double")
    )
    table = (
        examples_df.selectExpr("xxhash64(text) AS draw", "example.*")
        .toArrow()
        .sort_by("draw")
    )
    return Examples(Ragged.from_arrow(table["features"]), table["exposure"].to_numpy())
