"""Token alignment between two tokenizers, A and B, for cross-vocabulary distillation.

Both tokenizers encode the full text. An anchor is a token boundary shared by both where the next token starts with a
space. Anchors split the two id sequences into windows of roughly one word. Because words recur, each window's alignment
is computed once per task and cached, keyed by its pair of id tuples.

Texts are never shuffled. When two tokens end at the same offset, one is a suffix of the other, so the number of linked
id pairs is bounded by the total length of the vocabularies regardless of corpus size. The size of the link counts table
is checked: it is sent to every task if it fits the broadcast threshold, otherwise joined to each row's distinct links.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from cohortlens.llm.batches import sanitize_utf8
from cohortlens.llm.encoders import Encoder, TokenizerFile, add_prefix_space
from cohortlens.llm.memo import BatchMemoizer
from cohortlens.llm.pieces import to_binary_array, to_byte_arrays
from cohortlens.llm.ragged import (
    Ragged,
    find_sorted_indices,
    concat_ranges,
    run_start_mask,
)
from cohortlens.llm.words import iter_chunks
from cohortlens.operators.frames import extend, over, scalar, summarise
from cohortlens.operators.placement import fits_broadcast, materialise
from cohortlens.session import get_partition_count

MAX_CACHED_WINDOWS = 1 << 17

_CHUNK_BYTES = 1 << 21
_ALIGNMENT_SCHEMA = """
    doc_id long, n_a long, n_b long, n_groups long, groups string,
    link_a array<int>, link_b array<int>, link_uses array<int>"""
_EXPLODE_LINKS_EXPR = (
    "inline(arrays_zip(link_a, link_b, link_uses)) AS (a_id, b_id, uses)"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


def align_tokens(
    documents: DataFrame, first: TokenizerFile, second: TokenizerFile
) -> DataFrame:
    """Align each row's full `text` under the `first` (A) and `second` (B) tokenizers, returning one row per input row.

    Both encode the text with a prefix space, treating special tokens as plain text. Tokens are split into groups at the
    byte offsets where both end a token, and a group's link is its last A token and last B token. The output has
    `doc_id`; the token counts `n_a` and `n_b`; `n_groups`; the ids in `groups`, serialised as `a1,a2|b1;a3|b2,b3` (see
    `with_group_ids`); and parallel arrays of the distinct links (`link_a`, `link_b`) and their counts (`link_uses`).

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers. Only `doc_id` and
    `text` are read, ids may be null or duplicated, and empty input gives an empty result.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(
                first.load(plain_specials=True), second.load(plain_specials=True)
            )
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        **aligner.align(batch["text"][chunk]),
                    }
                )

    return documents.select(
        col("doc_id").cast("long"), sanitize_utf8().alias("text")
    ).mapInArrow(align_partition, _ALIGNMENT_SCHEMA)


def with_group_ids(aligned: DataFrame) -> DataFrame:
    """Parse `groups` from `align_tokens` into a `group_ids` column, with id arrays `a` and `b` for each group."""
    a_expr, b_expr = (
        f"CAST(split(split_part(ids, '|', {side}), ',') AS array<int>)"
        for side in (1, 2)
    )
    groups_expr = "array_remove(split(groups, ';'), '')"
    return extend(
        aligned,
        group_ids=f"transform({groups_expr}, ids -> struct({a_expr} AS a, {b_expr} AS b))",
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count `links` per (`a_id`, `b_id`) and flag each B id's most frequent pair as `best`, including ties.

    The best pairs map B's vocabulary to A's.
    """
    counts = summarise(
        aligned.selectExpr(_EXPLODE_LINKS_EXPR), ["a_id", "b_id"], links="sum(uses)"
    )
    return extend(counts, best=f"links = max(links) {over(['b_id'])}")


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score how typical each row's links are against the `count_links` output of a corpus. Missing pairs count as 0.

    Adds `n_links` (the row's link count), `n_best` (links that are a best pair) and `count_sum` (the sum of their
    corpus counts over all links). If `counts` derives from `aligned`, store or materialise `aligned` to avoid
    tokenising twice.
    """
    counts = materialise(counts.select("a_id", "b_id", "links", "best"))
    return (
        _score_in_tasks(aligned, counts)
        if fits_broadcast(counts)
        else _score_with_salted_join(aligned, counts)
    )


def _score_with_salted_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score links with a join, salting pairs that exceed one task's share of rows and replicating their counts."""
    numbered = materialise(
        aligned.selectExpr(
            "struct(*) AS whole", "monotonically_increasing_id() AS number"
        )
    )
    link_arrays = numbered.select(
        "number", "whole.link_a", "whole.link_b", "whole.link_uses"
    )
    join_keys = ["a_id", "b_id"]
    links = link_arrays.selectExpr("number", _EXPLODE_LINKS_EXPR)
    key_counts = materialise(summarise(links, join_keys, rows="count(*)"))
    rows_per_task = (
        scalar(key_counts, "coalesce(sum(rows), 0)")
        // get_partition_count(aligned.sparkSession)
        + 1
    )
    # Safe to broadcast: each skewed key exceeds one task's share of rows, so there are fewer of them than tasks.
    skewed_keys = broadcast(
        key_counts.where(f"rows > {rows_per_task}").selectExpr(
            *join_keys, f"ceil(rows / {rows_per_task}) AS salts"
        )
    )
    links = extend(
        links.join(skewed_keys, join_keys, "left"),
        salt="pmod(xxhash64(number), coalesce(salts, 1))",
    )
    counts = extend(
        counts.join(skewed_keys, join_keys, "left"),
        salt="explode(sequence(0L, coalesce(salts, 1) - 1))",
    )
    agg_exprs = dict(
        zip(
            _SCORE_COLUMNS, ("sum(uses)", "sum(if(best, uses, 0))", "sum(uses * links)")
        )
    )
    scores = summarise(
        links.join(counts, [*join_keys, "salt"], "left"), ["number"], **agg_exprs
    )
    input_columns = (
        col("whole")[name].alias(name)
        for name in aligned.columns
        if name.lower() not in _SCORE_COLUMNS
    )
    return (
        numbered.join(scores, "number", "left")
        .fillna(0, _SCORE_COLUMNS)
        .select(*input_columns, *_SCORE_COLUMNS)
    )


def _score_in_tasks(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    lookup = counts.toArrow().sort_by([("a_id", "ascending"), ("b_id", "ascending")])
    pair_keys = _pack_id_pairs(lookup["a_id"].to_numpy(), lookup["b_id"].to_numpy())
    totals, is_best = (
        np.append(lookup[name].to_numpy(), 0).astype(np.int64)
        for name in ("links", "best")
    )

    @arrow_udf(", ".join(f"{name} long" for name in _SCORE_COLUMNS))
    def compute_scores(
        link_a: pa.Array, link_b: pa.Array, link_uses: pa.Array
    ) -> pa.Array:
        uses = Ragged.from_arrow(link_uses)
        indices = find_sorted_indices(
            pair_keys,
            _pack_id_pairs(link_a.flatten().to_numpy(), link_b.flatten().to_numpy()),
        )
        prefix_sums = (
            np.append(0, np.cumsum(uses.values * weight))
            for weight in (1, is_best[indices], totals[indices])
        )
        return pa.StructArray.from_arrays(
            [np.diff(sums[uses.offsets]) for sums in prefix_sums], _SCORE_COLUMNS
        )

    scores = compute_scores("link_a", "link_b", "link_uses")
    return aligned.withColumns({name: scores[name] for name in _SCORE_COLUMNS})


class _TokenizerVocab:
    """A tokenizer and the byte representation of each token in its vocabulary."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._spellings = encoder.spellings()
        self.sizes = pc.binary_length(self._spellings).to_numpy()
        self.space_marked = pc.starts_with(self._spellings, " ").to_numpy(
            zero_copy_only=False
        )

    def tokens(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Encode each text with a prefix space, returning the token ids and a mask of texts that round-trip exactly."""
        prefixed = add_prefix_space(texts)
        ids = self._encoder.ids(texts if self._encoder.adds_space else prefixed)
        token_bytes = to_byte_arrays(self._spellings.take(ids.values))
        decoded = to_binary_array(
            Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        )
        return ids, pc.equal(decoded, prefixed.view(pa.large_binary())).to_numpy(
            zero_copy_only=False
        )


class Aligner:
    """Aligns batches of texts within one task, caching the alignments of the most frequent windows."""

    def __init__(
        self,
        first: Encoder,
        second: Encoder,
        max_cached_windows: int = MAX_CACHED_WINDOWS,
    ):
        self._sides = _TokenizerVocab(first), _TokenizerVocab(second)
        self._alignments = BatchMemoizer(self._align_windows, max_cached_windows)

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the alignment columns of `align_tokens` for a batch of texts."""
        (a, round_trips_a), (b, round_trips_b) = (
            vocab.tokens(texts) for vocab in self._sides
        )
        if not (round_trips := round_trips_a & round_trips_b).all():
            a = a.where(round_trips[a.rows])
            b = b.where(round_trips[b.rows])
        windows_a, windows_b = self._windows(a.values, b.values)
        aligned = self._alignments(_build_window_keys(windows_a, windows_b))
        window_offsets = np.searchsorted(windows_a.offsets, a.offsets)
        links = Ragged.from_arrow(aligned.field("links"))
        links = Ragged(links.values, links.offsets[window_offsets])
        return {
            "n_a": a.lengths,
            "n_b": b.lengths,
            "n_groups": links.lengths,
            "groups": _join_strings(aligned.field("groups"), window_offsets, ";"),
            **self._tallied(links),
        }

    def _windows(self, *id_arrays: np.ndarray) -> list[Ragged]:
        """Split both id arrays at the anchors. Every text starts with a space, so no window spans two texts."""
        word_starts, byte_offsets = [], []
        for vocab, ids in zip(self._sides, id_arrays):
            sizes = vocab.sizes[ids]
            word_starts.append(np.flatnonzero(vocab.space_marked[ids]))
            byte_offsets.append((sizes.cumsum() - sizes)[word_starts[-1]])
        anchors = (
            indices[is_shared]
            for indices, is_shared in zip(word_starts, _shared(*byte_offsets))
        )
        return [
            Ragged(ids, np.append(starts, len(ids)))
            for ids, starts in zip(id_arrays, anchors)
        ]

    def _align_windows(self, window_keys: pa.Array) -> pa.StructArray:
        """Return each window's serialised `groups` and its `links`, with each link packed into one integer."""
        key_bytes = to_byte_arrays(window_keys)
        combined = Ragged(key_bytes.values.view(np.int32), key_bytes.offsets // 4)
        a = combined.where(combined.values >= 0)
        b = ~combined.values[combined.values < 0]
        end_offsets = (
            vocab.sizes[ids].cumsum() for vocab, ids in zip(self._sides, (a.values, b))
        )
        last_a, last_b = map(np.flatnonzero, _shared(*end_offsets))
        serialised = (
            _join_strings(pa.array(ids).cast(pa.string()), np.append(0, last + 1), ",")
            for ids, last in ((a.values, last_a), (b, last_b))
        )
        group_offsets = np.searchsorted(last_a, a.offsets)
        groups = _join_strings(
            pc.binary_join_element_wise(*serialised, "|"), group_offsets, ";"
        )
        links = (
            a.values[last_a].astype(np.int64) * len(self._sides[1].sizes) + b[last_b]
        )
        return pa.StructArray.from_arrays(
            [groups, Ragged(links, group_offsets).to_arrow()], ["groups", "links"]
        )

    def _tallied(self, links: Ragged) -> dict[str, pa.Array]:
        """Return each text's distinct links and their occurrence counts."""
        vocab_size_a, vocab_size_b = (len(vocab.sizes) for vocab in self._sides)
        keys = np.sort(links.rows * (vocab_size_a * vocab_size_b) + links.values)
        run_starts = np.flatnonzero(run_start_mask(keys))
        offsets = np.searchsorted(run_starts, links.offsets)
        columns = (
            *np.divmod(keys[run_starts] % (vocab_size_a * vocab_size_b), vocab_size_b),
            np.diff(run_starts, append=len(keys)),
        )
        names = ("link_a", "link_b", "link_uses")
        return {
            name: Ragged(values.astype(np.int32), offsets).to_arrow()
            for name, values in zip(names, columns)
        }


def _shared(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each input marking the byte offsets present in both."""
    counts = np.zeros(max(left.max(initial=0), right.max(initial=0)) + 1, np.uint8)
    counts[left] = 1
    counts[right] += 1
    return counts[left] == 2, counts[right] == 2


def _build_window_keys(a: Ragged, b: Ragged) -> pa.Array:
    """Build a cache key for each window: its A ids followed by the bitwise complements of its B ids."""
    offsets = a.offsets + b.offsets
    combined = np.empty(offsets[-1], np.int32)
    combined[concat_ranges(offsets[:-1], a.lengths)] = a.values
    combined[concat_ranges(offsets[:-1] + a.lengths, b.lengths)] = ~b.values
    return to_binary_array(Ragged(combined, offsets))


def _join_strings(strings: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), strings), separator
    )


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids
