"""Mix sources according to target weights using cube-method balanced sampling.

A source's target divided by its size gives the expected number of copies of each document. The integer part is always
included, and the fractional part is an inclusion probability. Duplicate rows sum their expected counts, so at most one
copy per group is randomly sampled. Each source is split into bounded blocks that are sampled in parallel. Each block
preserves its word and document totals exactly and leaves at most two documents undecided. These are merged and
resampled until the source has a single block, whose remaining probabilities are rounded. Each source therefore
deviates from its target by less than one document.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.llm.blocks import with_position
from cohortlens.llm.cube import run_flight_phase, run_landing_phase
from cohortlens.operators.frames import extend, scalar, summarise, union
from cohortlens.operators.placement import (
    as_lookup,
    materialise,
    repartition_for_fanout,
)

BLOCK_DOCUMENTS = 256
LANDING_DOCUMENTS = 6

_WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0))"
# Distribute a group's copies evenly across its duplicate rows, which must have consecutive positions.
_COPIES_PER_ROW_EXPR = (
    "copies div repeats + bigint(position % repeats < copies % repeats)"
)


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weight_cycle`, with sources in code point order, nulls last."""
    sources = documents.selectExpr("source IS NULL AS unnamed", "source").distinct()
    weights_sql = ", ".join(f"{float(weight)!r}D" for weight in weight_cycle)
    indexed_sources = with_position(sources, ["unnamed", "source"])
    return indexed_sources.selectExpr(
        "source", f"array({weights_sql})[int(position % {len(weight_cycle)})] AS weight"
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count, splitting `budget` times the total word count across sources by weight.

    `weights` has `source` and `weight` columns. Each source's target is capped at `max_copies` times its size, and the
    excess is redistributed to the other sources by weight. Returns one row per input row with `doc_id`, `size` (word
    count), `source_size`, `target` (per source), `taken` (words selected), `source` and `copies`. Sampling is
    deterministic for a given seed, regardless of partitioning.

    Only `doc_id`, `source` and `text` are read. Null sources and IDs are treated as regular values. Sources without a
    positive weight and texts that are null or have no words get zero copies. Duplicate rows are all counted, and their
    copy counts differ by at most one. If two roundings of a source's remaining documents have equal error, the larger
    document is excluded. Empty input returns an empty DataFrame.
    """
    allocations = _allocate_copies(documents, weights, budget, max_copies, seed)
    exploded = extend(allocations, batch="explode(sequence(0, repeats - 1, 4096))")
    exploded = extend(
        exploded, position="explode(sequence(batch, least(batch + 4096, repeats) - 1))"
    )
    exploded = extend(exploded, copies=_COPIES_PER_ROW_EXPR)
    return exploded.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document copy allocated by `plan_mix`, with a 1-based index in `copy`.

    All input columns are preserved, except that an existing `copy` column is overwritten.
    """
    key_columns = ["doc_id", "source", "text_hash"]
    selected = (
        _allocate_copies(documents, weights, budget, max_copies, seed)
        .where("copies > 0")
        .select(*key_columns, "copies", "repeats")
    )
    join_condition = """
        offered.doc_id <=> chosen.doc_id AND offered.source <=> chosen.source
        AND xxhash64(offered.text) = chosen.text_hash"""

    def join_documents(units: DataFrame) -> DataFrame:
        joined = (
            documents.drop("copy")
            .alias("offered")
            .join(units.alias("chosen"), expr(join_condition))
        )
        return joined.selectExpr("struct(offered.*) AS document", "chosen.*")

    divisible = selected.where("copies % repeats = 0")
    with_remainder = selected.where("copies % repeats > 0")
    mixed = extend(join_documents(divisible), position="0")
    if not with_remainder.isEmpty():
        # A unique ID lets duplicates of the same row be numbered in parallel across tasks.
        with_row_ids = extend(
            join_documents(with_remainder),
            rest="xxhash64(string(document))",
            serial="monotonically_increasing_id()",
        )
        mixed = union(
            [
                mixed,
                with_position(
                    materialise(with_row_ids), [*key_columns, "rest", "serial"]
                ),
            ]
        )
    with_copy_counts = extend(mixed, copies=_COPIES_PER_ROW_EXPR).where("copies > 0")
    return with_copy_counts.selectExpr(
        "document.*", "explode(sequence(1, int(copies))) AS copy"
    )


def with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise words per unit `weight` until capped targets meet the budget."""
    word_budget = budget * scalar(sources, "coalesce(sum(source_size), 0)")
    cap_expr = f"double({max_copies} * source_size)"
    scale = 0.0
    while True:
        exceeds_cap = f"weight * {scale!r}D > {cap_expr}"
        next_scale = scalar(
            sources,
            f"try_divide({word_budget!r}D - sum(if({exceeds_cap}, {cap_expr}, 0)), sum(if({exceeds_cap}, 0, weight)))",
        )
        if next_scale is None or next_scale <= scale:
            return extend(sources, target=f"least(weight * {scale!r}D, {cap_expr})")
        scale = next_scale


def _allocate_copies(
    documents: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    """Return deduplicated rows with their input row count (`repeats`) and total allocated `copies`."""
    word_counts = documents.selectExpr(
        "doc_id", "source", "xxhash64(text) AS text_hash", f"{_WORD_COUNT_EXPR} AS size"
    )
    units = materialise(summarise(word_counts, word_counts.columns, repeats="count(*)"))
    source_stats = summarise(
        union(
            [
                units.selectExpr("source", "size * repeats AS words"),
                weights.select("source", "weight"),
            ]
        ),
        ["source"],
        source_size="coalesce(sum(words), 0)",
        weight="greatest(double(max(weight)), 0)",
        blocks=f"ceil(count(words) / {BLOCK_DOCUMENTS})",
    )
    targets = with_targets(
        materialise(source_stats), budget, max_copies
    ).withColumnRenamed("source", "named")
    expected_copies = "if(size > 0, target / source_size * repeats, 0)"
    pending = units.join(
        as_lookup(targets.drop("weight")), expr("source <=> named")
    ).drop("named")
    pending = extend(
        pending,
        copies=f"floor({expected_copies})",
        chance=f"{expected_copies} - floor({expected_copies})",
    )
    resolved = []
    for iteration in count():
        resolved.append(pending.where("chance IN (0, 1)"))
        pending = pending.where("chance NOT IN (0, 1)")
        if pending.isEmpty():
            return extend(union(resolved), copies="copies + bigint(chance)")
        hashed = extend(
            pending, draw=f"xxhash64({seed}, {iteration}, doc_id, source, text_hash)"
        )
        partitioned = repartition_for_fanout(
            extend(hashed, block="pmod(draw, blocks)"), "source", "block"
        )
        sampled = partitioned.groupBy("source", "block").applyInArrow(
            _sample_block, partitioned.schema
        )
        pending = materialise(
            extend(sampled, blocks=f"ceil(2 * blocks / {BLOCK_DOCUMENTS})")
        )


def _sample_block(units: pa.Table) -> pa.Table:
    """Run the cube-method flight phase on a block, followed by the landing phase if it is the source's only block."""
    units = units.sort_by([("size", "descending"), ("draw", "ascending")])
    balancing_vars = np.column_stack([units["size"].to_numpy(), np.ones(len(units))])
    rng = np.random.default_rng(units["draw"].to_numpy().view(np.uint64).sum())
    if units["blocks"][0].as_py() == 1:
        inclusion_probs = run_landing_phase(
            run_flight_phase(
                units["chance"].to_numpy(), balancing_vars, rng, LANDING_DOCUMENTS
            ),
            balancing_vars,
        )
    else:
        inclusion_probs = run_flight_phase(
            units["chance"].to_numpy(), balancing_vars, rng
        )
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(inclusion_probs)
    )
