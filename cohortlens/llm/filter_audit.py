"""Audit the overlap between a cleaning pipeline's filters: what each one removes under every possible ordering.

Each document's failures are stored as a bitmask. The bits for per-text filters are computed in a single scan. The bit
for the duplicate filter comes from a self semi-join that looks for a document with the same hash, the same text and a
smaller id. The two results are unioned and documents are counted per bitmask. The metrics for every ordering are then
derived from this small aggregate.

Only texts with a repeated hash enter the self-join. Its right side is reduced to the minimum id per text, and large
duplicate groups are salted to avoid skew.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import permutations
from math import ceil, factorial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortlens.functions.expressions import literal
from cohortlens.operators.frames import extend, scalar, summarise, union
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.session import get_partition_count

# Maps each filter's letter to its failure condition, a SQL expression over `text` and `words`.
QUALITY_FILTERS = {
    "A": "size(words) < 200",
    "B": "100L * size(array_distinct(words)) < 50L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 3L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
TEXT_HASH = "xxhash64(text)"

_WORDS_EXPR = r"array_remove(split(text, r'[\x20\x09-\x0D]'), '')"
# Composite key that distinguishes rows even when `doc_id` is null or duplicated.
_ROW_KEY = ("doc_id", "part", "hash")
_ROW_BYTES = 64
_SPLITS_PER_TASK = 4


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    part: str = "lang",
    filters: Mapping[str, str] = QUALITY_FILTERS,
    copy_filter: str = "E",
    orders: Iterable[str] | None = None,
) -> DataFrame:
    """Return filter metrics with one row per `part`, `filter_order` and `step`, including rows with zero counts.

    The metrics are `kept`, documents remaining after the step; `removed`, those it drops; `redundant`, those that fail
    its filter but were already dropped; `unique_fails`, those that fail only this filter; `good_lost` and `toxic_lost`,
    removed documents labelled `quality` = 1 and `toxic` = 1 respectively; and `shapley`, the filter's removals summed
    over all possible orderings.

    Args:
        documents: Input with `doc_id`, the full `text` and the `part` column. A null text or part is treated as ''.
        labels: Document labels. Unlabelled documents are neither good nor toxic; multiple labels are combined with OR.
        part: The column to group documents by.
        filters: Maps the letter of each per-text filter to its failure condition.
        copy_filter: The letter of the duplicate filter, which fails a document if another document, in any part, has
            the same text and a smaller id.
        orders: The orderings to report, as strings of letters. Defaults to all permutations.

    Every row is counted, including repeated rows. Rows with the same id are not treated as duplicates of each other,
    and a null id is neither smaller nor larger than any other id. Empty input produces an empty result.
    """
    letters = [*filters, copy_filter]
    if len(set(letters)) < len(letters) or any(len(letter) != 1 for letter in letters):
        raise ValueError(f"Every filter needs a letter of its own: {letters}")
    mask_counts = count_failure_combinations(
        documents, labels, part, list(filters.values())
    )
    return _simulate_filter_orders(
        mask_counts,
        letters,
        map("".join, permutations(letters)) if orders is None else orders,
    )


def compute_failure_masks(
    documents: DataFrame, part: str, conditions: Sequence[str]
) -> DataFrame:
    """Return the `failed` bitmask and the `rows` count for each `doc_id`, `part` and text hash.

    The mask has one bit per condition, followed by one for the duplicate filter.
    """
    texts = documents.selectExpr(
        "doc_id", f"coalesce(string({part}), '') AS part", "coalesce(text, '') AS text"
    )
    texts = extend(texts, hash=TEXT_HASH)
    mask_expr = " | ".join(
        [
            "0",
            *(
                f"if({condition}, {1 << index}, 0)"
                for index, condition in enumerate(conditions)
            ),
        ]
    )
    size_expr = f"octet_length(text) + {_ROW_BYTES}L"
    filter_results = materialise(
        extend(texts, words=_WORDS_EXPR).selectExpr(
            *_ROW_KEY, f"{size_expr} AS bytes", f"{mask_expr} AS failed"
        )
    )
    duplicates = extend(
        _find_exact_duplicates(texts, filter_results),
        failed=literal(1 << len(conditions)),
    )
    return summarise(
        union([filter_results, duplicates]),
        _ROW_KEY,
        failed="bit_or(failed)",
        rows="count(bytes)",
    ).drop("hash")


def count_failure_combinations(
    documents: DataFrame, labels: DataFrame, part: str, conditions: Sequence[str]
) -> DataFrame:
    """Count all `documents`, and those labelled `good` or `toxic`, per `part` and `failed` bitmask."""
    failure_masks = summarise(
        compute_failure_masks(documents, part, conditions),
        ["doc_id", "part", "failed"],
        rows="sum(rows)",
    )
    label_flags = summarise(
        labels,
        ["doc_id"],
        good="bool_or(int(quality) = 1)",
        toxic="bool_or(int(toxic) = 1)",
    )
    return summarise(
        failure_masks.join(label_flags, "doc_id", "left"),
        ["part", "failed"],
        documents="sum(rows)",
        good="sum(if(good, rows, 0))",
        toxic="sum(if(toxic, rows, 0))",
    )


def _find_exact_duplicates(texts: DataFrame, row_sizes: DataFrame) -> DataFrame:
    """Return the keys of rows whose text also appears under a smaller `doc_id`."""
    hash_groups = summarise(
        row_sizes, ["hash"], bytes="sum(bytes)", recurs="min(doc_id) < max(doc_id)"
    )
    hash_groups = materialise(hash_groups.where("recurs"))
    bytes_per_split = ceil(
        scalar(hash_groups, "coalesce(sum(bytes), 1)")
        / (_SPLITS_PER_TASK * get_partition_count(texts.sparkSession))
    )
    hash_groups = hash_groups.selectExpr(
        "hash", f"int(ceil(bytes / {bytes_per_split})) AS salts"
    )
    # Safe to broadcast: each skewed group is larger than one split, so there are fewer of them than splits.
    skewed_groups = broadcast(hash_groups.where("salts > 1"))
    salted = extend(
        texts.join(skewed_groups, "hash", "left"),
        salt="int(pmod(xxhash64(doc_id), coalesce(salts, 1)))",
    )
    all_salts_expr = "explode(sequence(0, salts - 1))"
    candidates = materialise(
        salted.drop("salts").join(
            as_lookup(extend(hash_groups, salt=all_salts_expr)), ["hash", "salt"]
        )
    )
    min_ids = extend(
        summarise(candidates, ["hash", "salts", "text"], doc_id="min(doc_id)"),
        salt=all_salts_expr,
    )
    join_condition = """
        later.hash = earlier.hash AND later.salt = earlier.salt
        AND later.text = earlier.text AND earlier.doc_id < later.doc_id"""
    return (
        candidates.alias("later")
        .join(min_ids.alias("earlier"), expr(join_condition), "left_semi")
        .select(*_ROW_KEY)
    )


def _simulate_filter_orders(
    mask_counts: DataFrame, letters: Sequence[str], orders: Iterable[str]
) -> DataFrame:
    """Compute per-step metrics for each ordering. `mask_counts` has at most one row per part and subset of filters."""
    filter_bits = {letter: 1 << index for index, letter in enumerate(letters)}
    step_structs = ", ".join(
        f"struct({literal(order)}, {index + 1}, {filter_bits[letter]}, {sum(map(filter_bits.get, set(order[:index])))})"
        for order in orders
        for index, letter in enumerate(order)
    )

    def sum_if(value_expr: str, condition: str) -> str:
        return f"aggregate(found, 0L, (so_far, one) -> so_far + if({condition}, {value_expr}, 0))"

    fails_filter = "one.failed & own != 0"
    is_removed = "one.failed & own != 0 AND one.failed & earlier = 0"
    # Among the filters that a document fails, each runs first in the same number of orderings.
    shapley_weight = f"({factorial(len(letters))} div bit_count(one.failed))"
    metrics = {
        "kept": sum_if("one.documents", "one.failed & (own | earlier) = 0"),
        "removed": sum_if("one.documents", is_removed),
        "redundant": sum_if(
            "one.documents", f"{fails_filter} AND one.failed & earlier != 0"
        ),
        "unique_fails": sum_if("one.documents", "one.failed = own"),
        "good_lost": sum_if("one.good", is_removed),
        "toxic_lost": sum_if("one.toxic", is_removed),
        "shapley": sum_if(f"one.documents * {shapley_weight}", fails_filter),
    }
    counts_by_part = summarise(
        mask_counts,
        ["part"],
        found="collect_list(struct(failed, documents, good, toxic))",
    )
    steps = counts_by_part.selectExpr(
        "*", f"inline(array({step_structs})) AS (filter_order, step, own, earlier)"
    )
    return extend(steps, **metrics).select("part", "filter_order", "step", *metrics)
