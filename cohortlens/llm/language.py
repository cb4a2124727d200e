"""Language identification using sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are trained with FTRL (see `ftrl`) on a bounded
stratified sample with an equal quota per language, 20% of which is held out for probability calibration. Prediction
is a single scan over the full texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.llm.batches import document_frequencies, apply_text_udf
from cohortlens.llm.ftrl import FtrlOptimiser, fit_temperature, compute_logits, softmax
from cohortlens.llm.ragged import Ragged, run_start_mask
from cohortlens.llm.sampling import bounded_sample
from cohortlens.operators.frames import scalar

UNDETERMINED = "und"

HASH_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_LANGUAGES = 1000

# Keep chunks small enough that a text index and an n-gram hash can be packed into 32 bits.
_CHUNK_BYTES = 1 << 18
_PIECE_CHARACTERS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_counts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the distinct hashed character n-grams (lengths 1 to 3) of each text and their counts.

    Texts are lower-cased and padded with a space at both ends. Control characters are replaced with spaces.
    """
    padded = [
        f" {text} "
        for text in pc.utf8_lower(texts.fill_null("")).to_numpy(zero_copy_only=False)
    ]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), ord(" ")
    )
    text_keys = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << HASH_BITS, list(map(len, padded))
    )
    keys, counts = _count_chunk_ngrams(code_points, text_keys)
    for start in range(_PIECE_CHARACTERS, len(code_points), _PIECE_CHARACTERS):
        chunk_keys, chunk_counts = _count_chunk_ngrams(
            code_points[start:], text_keys[start:]
        )
        keys, inverse_indices = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.concatenate([counts, chunk_counts]))
    offsets = np.searchsorted(
        keys, np.arange(len(padded) + 1, dtype=np.uint32) << HASH_BITS
    )
    return Ragged((keys & ((1 << HASH_BITS) - 1)).astype(np.intp), offsets), counts


def _count_chunk_ngrams(
    code_points: np.ndarray, text_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first `_PIECE_CHARACTERS` code points."""
    keys = []
    hashes = np.zeros(min(len(code_points), _PIECE_CHARACTERS), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        window = slice(offset, offset + _PIECE_CHARACTERS)
        count = len(code_points[window])
        hashes = (
            hashes[:count] ^ hashes[:count] >> 15 ^ code_points[window]
        ) * _HASH_MULTIPLIER
        keys.append(
            (text_keys[window] | hashes >> (32 - HASH_BITS))[
                text_keys[:count] == text_keys[window]
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


@dataclass(frozen=True)
class Vectoriser:
    """L2-normalised TF-IDF vectoriser. `columns` maps each hash to its feature index, or -1 if it is unused."""

    idf: np.ndarray
    columns: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the column indices and values of each text's sparse vector, using log-scaled term frequency."""
        hashes, counts = ngram_counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[hashes.values]
        values /= np.repeat(
            np.sqrt(hashes.holding(values**2).sums(), dtype=np.float32), hashes.lengths
        )
        columns = self.columns[hashes.values]
        valid_indices = hashes.holding(np.arange(len(columns))).where(columns >= 0)
        return valid_indices.holding(
            columns[valid_indices.values]
        ), valid_indices.holding(values[valid_indices.values])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. `weights` has one row per language."""

    languages: tuple[str, ...]
    vectoriser: Vectoriser
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            probs = softmax(
                compute_logits(*self.vectoriser.vectors(texts), self.weights)
                / self.temperature
            )
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions[has_letter], scores[has_letter] = (
                probs.argmax(axis=1)[has_letter],
                probs.max(axis=1)[has_letter],
            )
        predicted_languages = pa.array([*self.languages, UNDETERMINED]).take(
            predictions
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 12_000,
    sample_characters: int = 24_000_000,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
) -> LanguageModel:
    """Fit a language classifier on rows with non-null `lang` and `text`. No other columns are read.

    Training uses every n-gram in a sample of at most `sample_rows` distinct, untruncated texts, limited to roughly
    `sample_characters` characters in total. If there are no valid rows, the model has no languages. Raises `ValueError`
    if `lang` has more than `MAX_LANGUAGES` distinct values, since each needs its own row of weights.
    """
    rows = labelled_df.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text"
    )
    doc_freqs, num_docs = document_frequencies(
        rows, lambda chunk: ngram_counts(chunk)[0], 1 << HASH_BITS, _CHUNK_BYTES
    )
    idf = (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)
    vectoriser = Vectoriser(idf, _build_column_index(np.arange(1 << HASH_BITS)))
    sample = _sample_and_vectorise(rows, vectoriser, sample_rows, sample_characters)
    if not len(sample):
        return LanguageModel((), vectoriser, np.zeros((0, 1 << HASH_BITS)), 1.0)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    hashes = Ragged.from_arrow(sample["columns"])
    values = Ragged.from_arrow(sample["values"])
    vocab = np.flatnonzero(np.bincount(hashes.values))
    columns = hashes.holding(_build_column_index(vocab)[hashes.values])
    holdout_mask = (np.arange(len(labels)) - np.searchsorted(labels, labels)) % 5 == 4
    train = np.flatnonzero(~holdout_mask)
    holdout = np.flatnonzero(holdout_mask)
    weights = optimiser.fit(
        columns.take(train),
        values.take(train),
        labels[train],
        (len(languages), len(vocab)),
    )
    temperature = fit_temperature(
        compute_logits(columns.take(holdout), values.take(holdout), weights),
        labels[holdout],
    )
    nonzero_mask = weights.any(axis=0)
    pruned_vectoriser = replace(
        vectoriser, columns=_build_column_index(vocab[nonzero_mask])
    )
    return LanguageModel(
        tuple(languages),
        pruned_vectoriser,
        np.ascontiguousarray(weights[:, nonzero_mask]),
        temperature,
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of the full `text` as `lang_pred` and its calibrated probability as `score`.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    resolve to the first language in code point order. All rows, including duplicates, and all columns are preserved,
    except that existing `lang_pred` and `score` columns are overwritten. Empty input returns an empty DataFrame.
    """
    prediction = apply_text_udf(
        model.predict, "lang_pred string, score double", _CHUNK_BYTES
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def _build_column_index(hashes: np.ndarray) -> np.ndarray:
    columns = np.full(1 << HASH_BITS, -1, np.int32)
    columns[hashes] = np.arange(len(hashes))
    return columns


def _sample_and_vectorise(
    rows: DataFrame, vectoriser: Vectoriser, max_rows: int, max_characters: int
) -> pa.Table:
    """Return `lang`, `columns` and `values` for a stratified sample, sorted by language and then by text hash.

    Sorting by hash gives a deterministic pseudo-random order within each language.
    """

    def vectorise_batch(texts: pa.Array) -> pa.StructArray:
        columns, values = vectoriser.vectors(texts)
        return pa.StructArray.from_arrays(
            [columns.to_arrow(), values.to_arrow()], ["columns", "values"]
        )

    num_languages = max(scalar(rows, "count(DISTINCT lang)"), 1)
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has {num_languages} values, but a model holds at most {MAX_LANGUAGES} languages."
        )
    rows_per_lang = max(max_rows // num_languages, 1)
    chars_per_lang = max(max_characters // num_languages, 1)
    sample = bounded_sample(
        rows,
        rows_per_lang,
        size="length(text)",
        max_size=chars_per_lang,
        stratum="lang",
    )
    vectorised = sample.withColumn(
        "vector",
        apply_text_udf(
            vectorise_batch, "columns array<int>, values array<float>", _CHUNK_BYTES
        ),
    )
    table = vectorised.selectExpr(
        "lang", "xxhash64(text) AS draw", "vector.*"
    ).toArrow()
    return table.sort_by([("lang", "ascending"), ("draw", "ascending")])
