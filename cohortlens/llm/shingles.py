"""Build shingle sets sorted by corpus-wide document frequency.

Texts are hash-partitioned into blocks, and shingles into buckets. Each block emits one packed row of partial counts
per bucket, and each bucket returns the totals of the shingles that occur more than once. A shingle that appears in
every document therefore adds only one entry per block to its bucket, and the many shingles that occur once are never
shuffled back.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.prefixes import compute_prefix_lengths, min_overlap
from cohortlens.llm.ragged import Ragged, run_start_mask
from cohortlens.llm.words import CHUNK_BYTES, ngrams, spaced_words, hash_words
from cohortlens.operators.frames import extend
from cohortlens.operators.placement import repartition_for_fanout
from cohortlens.session import get_partition_count

_COUNTS_SCHEMA = "bucket long, block long, keys array<int>, counts array<int>"
_TOTALS_SCHEMA = "block long, bucket long, places array<int>, frequencies array<long>"
_SETS_SCHEMA = """
    doc_id long, digest binary, n_shingles long, tokens array<long>, typical_from int,
    matches long, probed long, indexed long"""


def build_shingle_sets(
    texts: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each text's `n_shingles`, the `tokens` it shares with other texts (rarest first) and its prefix lengths.

    `texts` must have `doc_id`, `digest` and `text`. A text that shares too few shingles to reach the threshold with any
    other gets no tokens, so only potential near duplicates incur downstream cost. Tokens from the 1-based position
    `typical_from` onwards have at least half the text's median token frequency: they are typical of its near-duplicate
    cluster rather than of a few shared edits.
    """
    n_blocks = max(
        ceil(total_bytes / CHUNK_BYTES), get_partition_count(texts.sparkSession)
    )
    n_buckets = ceil(n_blocks / 2)
    texts_by_block = repartition_for_fanout(
        extend(texts, block=f"pmod(xxhash64(digest), {n_blocks})"), "block"
    ).groupBy("block")
    counts_df = texts_by_block.applyInArrow(
        lambda block: _ShingleBlock(block, width, n_buckets).counts(), _COUNTS_SCHEMA
    )
    totals_df = (
        repartition_for_fanout(counts_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_shingle_counts, _TOTALS_SCHEMA)
    )
    return texts_by_block.cogroup(totals_df.groupBy("block")).applyInArrow(
        lambda block, totals: _ShingleBlock(block, width, n_buckets).ordered(
            totals, threshold
        ),
        _SETS_SCHEMA,
    )


class _ShingleBlock:
    """The distinct (shingle, text) pairs in a block, sorted by shingle hash and therefore by bucket."""

    def __init__(self, texts: pa.Table, width: int, n_buckets: int):
        shingles = ngrams(
            hash_words(*spaced_words(texts["text"].combine_chunks())), width
        )
        hashes = shingles.values.view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        row_indices = shingles.rows[order]
        distinct_mask = run_start_mask(hashes, row_indices)
        self._texts = texts
        self._hashes = hashes[distinct_mask]
        self._rows = row_indices[distinct_mask]
        run_starts = np.flatnonzero(run_start_mask(self._hashes))
        self._vocabulary, self._counts = self._hashes[run_starts], np.diff(
            run_starts, append=len(self._hashes)
        )
        self._buckets = ((self._vocabulary >> 32) * np.uint64(n_buckets) >> 32).view(
            np.int64
        )

    def counts(self) -> pa.Table:
        """Return this block's partial shingle counts, one row per bucket.

        Within a bucket, shingles are keyed by 32 bits of their hash. A collision can only overestimate a frequency,
        and does so consistently for all texts.
        """
        bucket_starts = np.flatnonzero(run_start_mask(self._buckets))
        keys = Ragged(
            self._vocabulary.astype(np.int32),
            np.append(bucket_starts, len(self._vocabulary)),
        )
        return pa.table(
            {
                "bucket": self._buckets[bucket_starts],
                "block": pa.repeat(self._texts["block"][0], len(bucket_starts)),
                "keys": keys.to_arrow(),
                "counts": keys.holding(self._counts.astype(np.int32)).to_arrow(),
            }
        )

    def ordered(self, totals: pa.Table, threshold: Fraction) -> pa.Table:
        """Return one frequency-sorted shingle set per text, given the corpus-wide `totals` aggregated from `counts`."""
        positions = Ragged.from_arrow(totals["places"])
        bucket_starts = np.searchsorted(self._buckets, totals["bucket"].to_numpy())
        global_counts = np.ones(len(self._vocabulary), np.int64)
        global_counts[bucket_starts[positions.rows] + positions.values] = (
            Ragged.from_arrow(totals["frequencies"]).values
        )
        frequencies = np.repeat(global_counts, self._counts)
        row_indices = self._rows
        n_texts = len(self._texts)
        sizes = np.bincount(row_indices, minlength=n_texts)
        is_candidate = np.bincount(
            row_indices[frequencies > 1], minlength=n_texts
        ) >= min_overlap(sizes, threshold)
        shared_indices = np.flatnonzero((frequencies > 1) & is_candidate[row_indices])
        shared_indices = shared_indices[
            np.lexsort((frequencies[shared_indices], row_indices[shared_indices]))
        ]
        tokens = Ragged.from_rows(
            self._hashes[shared_indices].view(np.int64),
            row_indices[shared_indices],
            n_texts,
        )
        token_freqs = tokens.holding(frequencies[shared_indices])
        medians = token_freqs.values[
            (token_freqs.offsets[:-1] + token_freqs.lengths // 2)[token_freqs.rows]
        ]
        return pa.table(
            {
                "doc_id": self._texts["doc_id"],
                "digest": self._texts["digest"],
                "n_shingles": sizes,
                "tokens": tokens.to_arrow(),
                "typical_from": (
                    1 + token_freqs.where(2 * token_freqs.values < medians).lengths
                ).astype(np.int32),
                **compute_prefix_lengths(sizes, token_freqs, threshold),
            }
        )


def _aggregate_shingle_counts(counts: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per block, the positions and totals of shingles seen more than once."""
    keys = Ragged.from_arrow(counts["keys"])
    key_ids = pa.array(keys.values).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_ids, Ragged.from_arrow(counts["counts"]).values).astype(
        np.int64
    )[key_ids]
    positions = keys.holding(
        (np.arange(len(key_ids)) - keys.offsets[keys.rows]).astype(np.int32)
    ).where(totals > 1)
    columns = {
        "places": positions.to_arrow(),
        "frequencies": positions.holding(totals[totals > 1]).to_arrow(),
    }
    return pa.table(
        {"block": counts["block"], "bucket": counts["bucket"], **columns}
    ).filter(positions.lengths > 0)
