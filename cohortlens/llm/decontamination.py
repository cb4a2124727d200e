"""Benchmark decontamination: detect training documents that leak benchmark items.

Items are indexed with BM25, and every passage of every document queries the index using block-max WAND (`wand`). A leak
contains at least one short n-gram of its item, and that n-gram falls entirely within some passage. An item's threshold
is the minimum score of these n-grams, so retrieval has no false negatives. Each candidate item is then verified against
the full document by the word n-gram overlap of its question and answer. Case, punctuation and whitespace are ignored.

Documents are never shuffled. An index that fits the session's broadcast threshold needs one scan of the corpus. A
larger index is split into shards of that size, with one scan per shard.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortlens.llm.batches import sanitize_utf8
from cohortlens.llm.blocks import TEXT_DIGEST
from cohortlens.llm.ragged import Ragged, find_sorted_indices
from cohortlens.llm.wand import BlockMaxIndex
from cohortlens.llm.words import (
    iter_chunks,
    ngrams,
    plain_words,
    hash_windows,
    hash_words,
)
from cohortlens.operators.frames import extend, summarise, union
from cohortlens.operators.placement import (
    as_lookup,
    get_broadcast_threshold,
    materialise,
)

# Upper bound on the size of one item word in a shard, including its posting and posting list.
_BYTES_PER_WORD = 96

_EVIDENCE_SCHEMA = (
    "score double, question_overlap double, answer_overlap double, matched_words long"
)
_LEAK_SCHEMA = f"doc_id long, digest binary, item_id long, {_EVIDENCE_SCHEMA}"


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds and retrieval settings for leak detection.

    An item's word is matched if it is in an n-gram of `run_words` words found in the document, or in a shorter question
    or answer found in full. A question or answer matches if at least a `min_overlap` fraction of its words are matched.
    An item leaks if both parts match, if one matches with at least `part_words` matched words, or if at least
    `excerpt_words` words are matched in total. Matches can be anywhere in the document. An item shorter than
    `run_words` leaks only if it appears in full.

    Passages are `2 * stride` words long and overlap by half. An index term is `term_words` consecutive words; bigrams
    give much tighter bounds than unigrams. `k1` and `b` are the BM25 parameters.
    """

    run_words: int = 5
    min_overlap: float = 0.7
    part_words: int = 8
    excerpt_words: int = 13
    stride: int = 32
    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self):
        if (
            not self.term_words
            <= self.run_words
            <= min(self.part_words, self.excerpt_words, self.stride)
        ):
            raise ValueError(
                "A run must hold a term, and fit in a repeated part, an excerpt and a stride."
            )

    def witnesses(self, question_length: int, answer_length: int) -> list[range]:
        """Return word spans of an item such that any leak contains at least one of them in full."""
        n_words = question_length + answer_length
        ngram_size = min(self.run_words, n_words)
        spans = [
            range(start, start + ngram_size)
            for start in range(n_words - ngram_size + 1)
        ]
        longer_part = max(
            range(question_length), range(question_length, n_words), key=len
        )
        return (
            [*spans, longer_part]
            if len(longer_part) < self.run_words <= n_words
            else spans
        )

    def term_width(self, question_length: int, answer_length: int) -> int:
        """Return an item's index term size in words: `term_words`, capped at the shortest span from `witnesses`."""
        return min(
            self.term_words, len(self.witnesses(question_length, answer_length)[-1])
        )


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`. The answer is the last sentence, if there are several."""
    question_expr = r"regexp_extract(text, r'(?s)^(.*(?:[.?!:]\s|\n))(?=\s*+\S)')"
    with_question = items.selectExpr("item_id", "text", f"{question_expr} AS question")
    return with_question.selectExpr(
        "item_id",
        "if(question = '', text, question) AS question",
        "if(question = '', '', substring(text, length(question) + 1)) AS answer",
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int | None = None,
) -> DataFrame:
    """Return one row for each pair of document row and leaked item.

    The columns are `doc_id`, the text's `digest`, `item_id`, the best passage's BM25 `score`, `question_overlap`,
    `answer_overlap` (null for a part without words) and `matched_words`.

    Reads only `doc_id` and `text` from `documents`, and `item_id`, `question` and `answer` from `items`. Ids may be
    null or duplicated, and identical item rows are deduplicated. Null text is treated as empty and never matches; long
    texts are not truncated. Every item with at least one word is searched for, so exclude items that could appear in
    ordinary text by chance. The result is empty if either input is empty.
    """
    weighted, total_words = _compute_bm25_weights(items, rules)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_DIGEST} AS digest", "text"
    )
    texts = texts.withColumn("text", sanitize_utf8())
    n_shards = ceil(
        total_words
        / (
            shard_words
            or max(
                get_broadcast_threshold(documents.sparkSession) // _BYTES_PER_WORD,
                10_000,
            )
        )
    )
    shards = (
        weighted.where(f"pmod(xxhash64(item), {n_shards}) = {shard_id}").toArrow()
        for shard_id in range(n_shards)
    )
    empty_df = documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)
    return union(
        [
            empty_df,
            *(
                _scan(texts, _IndexShard(shard, rules))
                for shard in shards
                if len(shard)
            ),
        ]
    )


def flag_contaminated(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the number of leaked items (`n_items`) for each document row.

    Also includes the `find_leaks` columns for the item with the most matched words, breaking ties by smallest id.
    """
    leak_struct = (
        "struct(item_id, score, question_overlap, answer_overlap, matched_words)"
    )
    leaks_by_digest = summarise(
        find_leaks(documents, items, rules).drop("doc_id").distinct(),
        ["digest"],
        n_items="count(*)",
        worst=f"min(struct(-matched_words, {leak_struct} AS leak)).leak",
    )
    joined = documents.selectExpr("doc_id", f"{TEXT_DIGEST} AS digest").join(
        as_lookup(leaks_by_digest), "digest", "left"
    )
    flag_exprs = (
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
    )
    return joined.selectExpr("doc_id", *flag_exprs, "worst.*")


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose text is flagged by `find_leaks`, preserving all columns and any duplicates among the rest."""
    contaminated_digests = as_lookup(
        find_leaks(documents, items, rules).select("digest").distinct()
    ).alias("leaking")
    return documents.join(
        contaminated_digests, expr(f"{TEXT_DIGEST} = leaking.digest"), "left_anti"
    )


def _compute_bm25_weights(items: DataFrame, rules: LeakRules) -> tuple[DataFrame, int]:
    """Return each item's word hashes, sorted distinct `terms` and BM25 `weights`, along with the total word count."""

    # Hash words and extract terms in one UDF. A second, chained UDF would need its own Python worker in each task,
    # and executors keep those workers, and their memory, for the rest of the session.
    @arrow_udf("question array<long>, answer array<long>, every_term array<long>")
    def hash_words_and_terms(questions: pa.Array, answers: pa.Array) -> pa.Array:
        word_hashes = [
            hash_words(*plain_words(texts)).to_arrow() for texts in (questions, answers)
        ]
        pairs = zip(*(hashes.to_numpy(zero_copy_only=False) for hashes in word_hashes))
        terms = pa.array(
            [
                _extract_index_terms(question, answer, rules)
                for question, answer in pairs
            ],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays(
            [*word_hashes, terms], ["question", "answer", "every_term"]
        )

    tokenised = items.selectExpr(
        "bigint(item_id) AS item_id", "question", "answer"
    ).distinct()
    tokenised = tokenised.withColumn(
        "hashes",
        hash_words_and_terms(sanitize_utf8("question"), sanitize_utf8("answer")),
    )
    tokenised = tokenised.select("item_id", "hashes.*")
    tokenised = materialise(
        extend(
            tokenised,
            item="monotonically_increasing_id()",
            words="size(question) + size(answer)",
        )
    )
    tokenised = tokenised.where("words > 0")
    n_items, total_words = tokenised.selectExpr(
        "count(*)", "coalesce(sum(words), 0)"
    ).first()
    occurrences = extend(tokenised, term="explode(every_term)")
    postings = materialise(
        summarise(occurrences, ["item", "words", "term"], uses="int(count(*))")
    )
    term_idf = summarise(
        postings,
        ["term"],
        idf=f"ln(1 + ({n_items} - count(*) + 0.5D) / (count(*) + 0.5D))",
    )
    length_norm_expr = f"{rules.k1}D * (1 - {rules.b}D + {rules.b}D * words * {n_items} / {max(total_words, 1)})"
    weight_expr = f"idf * uses * {rules.k1 + 1}D / (uses + {length_norm_expr})"
    weighted = extend(postings.join(materialise(term_idf), "term"), weight=weight_expr)
    postings_by_item = summarise(
        weighted, ["item"], postings="sort_array(collect_list(struct(term, weight)))"
    )
    columns = (
        "item",
        "item_id",
        "question",
        "answer",
        "postings.term AS terms",
        "postings.weight AS weights",
    )
    return (
        materialise(tokenised.join(postings_by_item, "item").selectExpr(*columns)),
        total_words,
    )


def _extract_index_terms(
    question: np.ndarray, answer: np.ndarray, rules: LeakRules
) -> np.ndarray:
    """Return an item's index terms in word order."""
    return hash_windows(
        np.concatenate([question, answer]), rules.term_width(len(question), len(answer))
    )


class _IndexShard:
    """A size-bounded shard of benchmark items and its BM25 index."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._questions = Ragged.from_arrow(items["question"])
        self._answers = Ragged.from_arrow(items["answer"])
        terms = Ragged.from_arrow(items["terms"])
        weights = Ragged.from_arrow(items["weights"])
        thresholds = [
            self._threshold(item, terms[item], weights[item])
            for item in range(len(items))
        ]
        self._index = BlockMaxIndex(terms, weights.values, np.array(thresholds))
        self._widths = {
            rules.term_width(*sizes)
            for sizes in set(zip(self._questions.lengths, self._answers.lengths))
        }

    def leaks(self, documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the verified leaks in a chunk of documents."""
        words = hash_words(*plain_words(documents["text"]))
        matches = []
        for row, scores in self._retrieve(words).items():
            get_ngrams = cache(
                lambda ngram_size, doc_words=words[row]: np.sort(
                    hash_windows(doc_words, ngram_size)
                )
            )
            results = (
                (item, score, self._verify(item, get_ngrams))
                for item, score in scores.items()
            )
            matches += [
                (row, item, score, *evidence)
                for item, score, evidence in results
                if evidence
            ]
        if matches:
            rows, items, *metrics, matched_counts = map(list, zip(*matches))
            columns = [
                *documents.select(["doc_id", "digest"]).take(rows).columns,
                self._ids.take(items),
            ]
            columns += [
                *(pa.array(metric, pa.float64()) for metric in metrics),
                pa.array(matched_counts),
            ]
            yield pa.record_batch(
                columns, names=[field.split()[0] for field in _LEAK_SCHEMA.split(",")]
            )

    def _threshold(self, item: int, terms: np.ndarray, weights: np.ndarray) -> float:
        """Return a lower bound on the score of a passage containing any of the item's `witnesses` spans.

        A term's weight is split evenly across its occurrences.
        """
        question = self._questions[item]
        answer = self._answers[item]
        term_indices = np.searchsorted(
            terms, _extract_index_terms(question, answer, self._rules)
        )
        prefix_sums = [
            0,
            *(weights / np.bincount(term_indices))[term_indices].cumsum().tolist(),
        ]
        term_overlap = len(question) + len(answer) - len(term_indices)
        spans = self._rules.witnesses(len(question), len(answer))
        return min(
            prefix_sums[span.stop - term_overlap] - prefix_sums[span.start]
            for span in spans
        )

    def _retrieve(self, words: Ragged) -> dict[int, dict[int, float]]:
        """Return each document's candidate items with their highest score across its passages."""
        stride = self._rules.stride
        passages = []
        query_terms = []
        passage_offsets = np.concatenate([[0], np.cumsum(words.lengths // stride + 1)])
        for width in self._widths:
            terms = ngrams(words, int(width))
            posting_list_ids = self._index.lists_of(terms.values)
            hits = terms.holding(np.arange(len(posting_list_ids))).where(
                posting_list_ids >= 0
            )
            segments = (hits.values - terms.offsets[hits.rows]) // stride
            # Each stride-long segment is the first half of one passage and the second half of the previous one.
            passages += [
                passage_offsets[hits.rows] + np.maximum(segments - lag, 0)
                for lag in (0, 1)
            ]
            query_terms += [posting_list_ids[hits.values]] * 2
        passages = np.concatenate(passages)
        order = np.argsort(passages, kind="stable")
        queries = Ragged.from_rows(
            np.concatenate(query_terms)[order], passages[order], passage_offsets[-1]
        )
        candidates = defaultdict(dict)
        for passage, item, score in self._index.search(
            queries.distinct(len(self._index.vocabulary))
        ):
            scores = candidates[
                int(np.searchsorted(passage_offsets, passage, side="right")) - 1
            ]
            scores[item] = max(score, scores.get(item, 0))
        return candidates

    def _verify(
        self, item: int, get_ngrams: Callable[[int], np.ndarray]
    ) -> tuple | None:
        """Return (question overlap, answer overlap, matched word count) if the document leaks the item, else None."""
        rules = self._rules
        question = self._questions[item]
        answer = self._answers[item]
        words = np.concatenate([question, answer])
        matched = _matched_word_mask(
            words, get_ngrams, min(rules.run_words, len(words))
        )
        part_masks = np.split(matched, [len(question)])
        for mask, part in zip(part_masks, (question, answer)):
            if 0 < len(part) < rules.run_words <= len(words):
                mask |= _matched_word_mask(part, get_ngrams, len(part))
        part_matches = [
            mask.sum() >= rules.min_overlap * len(mask) - 1e-9 for mask in part_masks
        ]
        has_long_match = any(
            is_match and mask.sum() >= rules.part_words
            for is_match, mask in zip(part_matches, part_masks)
        )
        if all(part_matches) or has_long_match or matched.sum() >= rules.excerpt_words:
            return *(mask.mean() if len(mask) else None for mask in part_masks), int(
                matched.sum()
            )
        return None


def _matched_word_mask(
    words: np.ndarray, get_ngrams: Callable[[int], np.ndarray], ngram_size: int
) -> np.ndarray:
    """Return a mask of the words covered by an n-gram found in the document's sorted hashes from `get_ngrams`."""
    return np.convolve(
        find_sorted_indices(get_ngrams(ngram_size), hash_windows(words, ngram_size))
        >= 0,
        np.ones(ngram_size, bool),
    )


def _scan(texts: DataFrame, shard: _IndexShard) -> DataFrame:
    """Eagerly search all texts for one shard's items, so that no task holds two shards at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield from shard.leaks(batch[chunk])

    return materialise(texts.mapInArrow(search_partition, _LEAK_SCHEMA))
