"""Splitting a batch of texts into words and hashing their n-grams, inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cohortlens.llm.ragged import Ragged, concat_ranges, run_start_mask

CHUNK_BYTES = 1 << 22

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `size` bytes, which bounds a task's working memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    starts = np.flatnonzero(run_start_mask(np.cumsum(lengths, dtype=np.int64) // size))
    return (
        slice(start, end)
        for start, end in pairwise([0, *starts[1:].tolist(), len(texts)])
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw)).view(np.int64)


def spaced_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """The runs between ASCII white space, with A to Z in lower case, as places in a vocabulary."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = pieces.flatten().dictionary_encode()
    words = Ragged.from_lengths(
        coded.indices.to_numpy(), pieces.value_lengths().to_numpy()
    )
    is_word = pc.binary_length(coded.dictionary).to_numpy() > 0
    return words.where(is_word[words.values]), coded.dictionary


def plain_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """The runs of letters and digits, decomposed and in lower case, as places in a vocabulary.

    Each Chinese or Japanese character is a word. The Unicode rules are slow, so they see only the batch's distinct
    tokens, and of those only the ones with more than ASCII letters and digits.
    """
    tokens, spellings = spaced_words(texts)
    irregular = pc.invert(pc.ascii_is_alnum(spellings))
    folded = pc.utf8_lower(pc.utf8_normalize(spellings.filter(irregular), "NFKD"))
    folded = pc.replace_substring_regex(folded, r"[^\pL\pM\pN]+", " ")
    folded = pc.replace_substring_regex(
        folded, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    parts, vocabulary = spaced_words(pc.replace_with_mask(spellings, irregular, folded))
    words = parts.take(tokens.values)
    return Ragged(words.values, words.offsets[tokens.offsets]), vocabulary


def hash_words(words: Ragged, vocabulary: pa.Array) -> Ragged:
    """The words as hashes, which mean the same in every task."""
    return words.holding(hash_strings(vocabulary)[words.values])


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for place in range(width):
        hashes ^= words[place : place + count].view(np.uint64)
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def ngrams(words: Ragged, width: int) -> Ragged:
    """The hashed n-grams of each row, in order. A row with fewer words is one n-gram, and an empty row has none."""
    lengths = words.lengths
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.int64)
    padded[concat_ranges(starts, lengths)] = words.values
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return Ragged.from_lengths(
        hash_windows(padded, width)[concat_ranges(starts, counts)], counts
    )
