"""Exact Jaccard self-join on word shingles, using adaptive multi-match prefix filtering.

1. Deduplicate identical texts, keeping the smallest `doc_id` as their representative.
2. Count shingles across all texts, and choose each text's prefix by estimated cost (`shingles`, `prefixes`).
3. Partition the candidate texts into blocks of bounded size, co-locating similar texts where possible.
4. Probe each text against every block whose prefixes share enough tokens with it.

Spark therefore joins texts to blocks, never to each other. When only the connected components are needed, each block
is self-joined first, and texts connected by that step are not compared again. The cost of a very large cluster of
near duplicates then scales roughly with the number of members rather than the number of pairs.

Texts are split into words on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.llm.blocks import TEXT_DIGEST, cogroup_blocks
from cohortlens.llm.components import connected_components
from cohortlens.llm.prefixes import LINK_SCHEMA, PrefixIndex
from cohortlens.llm.shingles import build_shingle_sets
from cohortlens.operators.frames import extend, scalar, summarise, union
from cohortlens.operators.placement import (
    as_lookup,
    materialise,
    repartition_for_fanout,
)
from cohortlens.session import get_partition_count

BLOCK_TOKENS = 1 << 16

_SET_COLUMNS = (
    "doc_id",
    "label",
    "n_shingles",
    "tokens",
    "typical_from",
    "matches",
    "probed",
    "indexed",
)
_ROW_WEIGHT_EXPR = "size(tokens) + 64"
_TYPICAL_TOKENS_EXPR = "slice(tokens, typical_from, size(tokens))"


class JaccardJoin:
    """Links documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Only `doc_id` and `text` are read, and texts are never truncated. A text with fewer than `width` words forms a
    single shingle. A text that is null or has no words has no shingles and is never linked, even to its duplicates.
    Rows that share a `doc_id` are versions of one document, which gets the links of all of them. Rows with a null
    `doc_id` are never linked. Empty input produces empty output. `block_tokens` controls task size and does not affect
    the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_tokens: int = BLOCK_TOKENS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
            )
        self._documents = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "text", f"{TEXT_DIGEST} AS digest"
        )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._capacity = block_tokens

    def components(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        initial_roots = connected_components(
            self._links_within_blocks().drop("similarity")
        )
        labelled = self._linkable.join(
            initial_roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = materialise(
            extend(labelled, label="coalesce(root, doc_id)").select(*_SET_COLUMNS)
        )
        cross_label_links = self._links_between_labels(
            labelled, PrefixIndex.joining_links
        ).drop("similarity")
        members = materialise(self.members())
        edges = initial_roots.union(cross_label_links).union(
            members.select("doc_id", "representative_id")
        )
        roots = connected_components(edges).withColumnRenamed("node", "doc_id")
        return members.join(roots, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    def links(self) -> DataFrame:
        """Return all links between representatives of distinct texts: `left_id` < `right_id`, and their `similarity`."""
        links = self._links_between_labels(self._linkable, PrefixIndex.all_links).where(
            "left_id != right_id"
        )
        return summarise(links, ["left_id", "right_id"], similarity="max(similarity)")

    def members(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and the `representative_id` used for it in `links`."""
        texts = self._sets.selectExpr("digest", "n_shingles", "doc_id AS first_id")
        representative_expr = "if(n_shingles > 0 AND doc_id IS NOT NULL, first_id, doc_id) AS representative_id"
        return self._rows.join(texts, "digest").selectExpr(
            "doc_id", "n_shingles", representative_expr
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return materialise(
            self._documents.selectExpr(
                "doc_id", "digest", "coalesce(octet_length(text), 0) AS bytes"
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        texts = _deduplicate_by_key(
            self._documents, self._rows, key="digest", order="doc_id"
        )
        total_bytes = scalar(self._rows, "coalesce(sum(bytes + 64L), 0)")
        return materialise(
            build_shingle_sets(texts, total_bytes, self._width, self._threshold)
        )

    @cached_property
    def _linkable(self) -> DataFrame:
        return extend(
            self._sets.where("size(tokens) > 0 AND doc_id IS NOT NULL"), label="doc_id"
        ).select(*_SET_COLUMNS)

    @cached_property
    def _shared_blocks(self) -> int:
        total_weight = scalar(self._linkable, f"coalesce(sum({_ROW_WEIGHT_EXPR}), 0)")
        return max(
            ceil(total_weight / self._capacity),
            get_partition_count(self._documents.sparkSession),
        )

    def _crowded(self, sets: DataFrame, key: str) -> DataFrame:
        """Return the skewed keys whose sets exceed the block capacity, with the number of `slices` each one needs."""
        return as_lookup(
            summarise(
                sets, [key], slices=f"ceil(sum({_ROW_WEIGHT_EXPR}) / {self._capacity})"
            ).where("slices > 1")
        )

    def _in_blocks(self, sets: DataFrame) -> DataFrame:
        """Assign each set a `block` by its blocking key, `home`. Small groups share blocks; skewed keys are salted."""
        shared_expr = f"pmod(xxhash64(home), {self._shared_blocks})"
        salted_expr = "xxhash64(home, pmod(xxhash64(home, doc_id), slices))"
        with_slices = sets.join(self._crowded(sets, "home"), "home", "left")
        return with_slices.selectExpr(
            *_SET_COLUMNS, f"if(slices IS NULL, {shared_expr}, {salted_expr}) AS block"
        )

    def _links_within_blocks(self) -> DataFrame:
        """Self-join each block.

        Near duplicates usually share their minimum and maximum typical tokens. Using both as blocking keys makes the
        blocks of a large cluster overlap, so their links connect the cluster.
        """
        threshold = self._threshold
        keyed = extend(
            self._linkable,
            home=f"explode(array(array_min({_TYPICAL_TOKENS_EXPR}), ~array_max({_TYPICAL_TOKENS_EXPR})))",
        )
        blocks = repartition_for_fanout(self._in_blocks(keyed), "block").groupBy(
            "block"
        )
        return blocks.applyInArrow(
            lambda sets: PrefixIndex(sets, sets, threshold).joining_links(), LINK_SCHEMA
        )

    def _links_between_labels(
        self, sets: DataFrame, find_links: Callable[[PrefixIndex], pa.Table]
    ) -> DataFrame:
        """Compare all candidate pairs of sets with different labels. Skewed labels get dedicated blocks."""
        threshold = self._threshold
        keyed = sets.where("indexed > 0").join(
            self._crowded(sets, "label"), "label", "left"
        )
        keyed = extend(
            keyed, home=f"if(slices IS NULL, array_min({_TYPICAL_TOKENS_EXPR}), label)"
        ).drop("slices")
        indexed_sets = self._in_blocks(keyed)
        probe_sets = materialise(
            sets.join(as_lookup(self._visits(sets, indexed_sets)), "doc_id")
        )
        return cogroup_blocks(
            indexed_sets,
            probe_sets.select(*indexed_sets.columns),
            lambda indexed, probes: find_links(PrefixIndex(indexed, probes, threshold)),
            LINK_SCHEMA,
            visitor_id="doc_id",
            weight=_ROW_WEIGHT_EXPR,
            capacity=self._capacity,
        )

    def _visits(self, sets: DataFrame, indexed_sets: DataFrame) -> DataFrame:
        """Find the (`doc_id`, `block`) pairs to probe, using an inverted index with one entry per prefix token and block.

        An entry has an `owner` if all its sets share a label. Probes are joined to the owners before the entries, so
        that the many entries with the probe's own label are filtered out in one step.
        """
        index = materialise(
            summarise(
                extend(indexed_sets, token="explode(slice(tokens, 1, int(indexed)))"),
                ["token", "block"],
                owner="if(min(label) = max(label), min(label), NULL)",
                smallest="min(n_shingles)",
                fewest_matches="min(matches)",
            )
        )
        owners = materialise(
            index.selectExpr("token AS wanted", "owner AS host").distinct()
        )
        probes = sets.selectExpr(
            "doc_id",
            "label",
            "n_shingles",
            "matches",
            "size(tokens) AS shared",
            "posexplode(slice(tokens, 1, int(probed))) AS (place, wanted)",
        )
        overlap_ratio = self._threshold / (1 + self._threshold)
        max_overlap_expr = "least(shared, shared - place + matches - 1)"
        hits = (
            probes.join(owners, "wanted")
            .where("NOT host <=> label")
            .join(index, expr("token = wanted AND owner <=> host"))
            .where("smallest <= n_shingles")
            .where(
                f"{max_overlap_expr} * {overlap_ratio.denominator} >= (n_shingles + smallest) * {overlap_ratio.numerator}"
            )
        )
        candidates = summarise(
            hits,
            ["doc_id", "block"],
            enough="count(*) >= min(least(matches, fewest_matches))",
        )
        return candidates.where("enough").drop("enough")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each `JaccardJoin` component, with all its columns.

    Documents with no words and rows with a null `doc_id` are never linked and are all kept. Among rows that share a
    retained `doc_id`, the one whose text sorts first by code point is kept.
    """
    components = materialise(JaccardJoin(documents, width, threshold).components())
    retained = documents.join(
        as_lookup(components.where("doc_id != component_id").select("doc_id")),
        "doc_id",
        "left_anti",
    )
    return _deduplicate_by_key(retained, components, key="doc_id", order="text").to(
        documents.schema
    )


def _deduplicate_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, order: str
) -> DataFrame:
    """Keep one row per key, shuffling only rows with duplicate keys. `keys_df` is a narrow table with the same keys."""
    duplicate_keys = as_lookup(
        summarise(keys_df, [key], copies="count(*)").where("copies > 1").select(key)
    )
    duplicates = df.join(duplicate_keys, key, "left_semi").selectExpr(
        key, order, "struct(*) AS whole"
    )
    deduplicated = summarise(
        duplicates, [key], whole=f"min_by(whole, struct({order} IS NULL, {order}))"
    ).select("whole.*")
    return union([df.join(duplicate_keys, key, "left_anti"), deduplicated])
