"""Reports for curating code lists and validating terminology releases."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import array_literal, recode
from cohortlens.functions.statistics import safe_divide
from cohortlens.operators.frames import extend, over, scalar, summarise, union
from cohortlens.operators.graph import find_cycles, find_reachable_nodes
from cohortlens.operators.overlap import count_shared_items
from cohortlens.operators.placement import as_lookup, fits_broadcast, materialise
from cohortlens.plans import terminology
from cohortlens.plans.facts import tag_events
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import Network
from cohortlens.session import get_partition_count
from cohortlens.sources.inputs import PATIENT_KEY, Inputs
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import CLINICAL_CATEGORIES

ANCESTORS = Table(
    "concept_ancestors", "concept_id bigint, ancestor_id bigint, distance int"
)
CODE_LIST_CHANGES = Table(
    "code_list_changes", "category string, concept_id bigint, change string"
)

# Approximate maximum number of (patient, ancestor concept) pairs to deduplicate per task.
PAIRS_PER_TASK = 1_000_000


def concept_code_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand the clinical include and exclude rules over the concept hierarchy and add labels.

    Returns one row per category and concept. Within a category, exclusions take precedence over inclusions.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    codes = terminology.concept_codes(inputs["code_rules"], inputs["concept_links"])
    labelled = terminology.with_labels(
        codes, inputs["code_rules"], inputs["concept_terms"]
    )
    return labelled.selectExpr("category", "concept_id", "condition_id", "term")


def concept_closure(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the transitive closure of the concept hierarchy, so rules can be expanded by lookup.

    `distance` is the length of the shortest is-a path. Self-references are excluded, even for concepts in a cycle.
    """
    store = TableStore(spark, store_dir)
    ancestors = terminology.ancestors(
        Inputs.from_folder(spark, input_dir)["concept_links"]
    )
    store.replace(ANCESTORS, ancestors.where("concept_id != ancestor_id"))
    return store.read(ANCESTORS)


def concept_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the concepts in each hierarchy cycle, with the cycle's size and descendant count.

    A valid release returns no rows. In a cycle, a rule for one concept silently matches all the others.
    `cycle_id` is the lowest concept ID in the strongly connected component.
    """
    edges = terminology.downward_edges(
        Inputs.from_folder(spark, input_dir)["concept_links"]
    )
    members = materialise(find_cycles(edges))
    reachable = find_reachable_nodes(edges, members.withColumnRenamed("node", "source"))
    cycle_sizes = summarise(members, ["cycle_id"], cycle_size="count(*)")
    totals = cycle_sizes.join(
        summarise(reachable, ["cycle_id"], descendants="count(*)"), "cycle_id"
    )
    return members.join(totals, "cycle_id").selectExpr(
        "node AS concept_id",
        "cycle_id",
        "cycle_size",
        "descendants - cycle_size AS concepts_below",
    )


def concept_subtree_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the concepts, events and patients that a subtree rule on each concept would match.

    All input events are included, without validation. Each event and patient is counted once per concept, even if
    several paths lead to it. `own_events` counts the events coded directly with the concept.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    events = inputs["clinical_events"]
    concepts = terminology.hierarchy(inputs["concept_links"]).selectExpr(
        "explode(array(child_id, parent_id)) AS id"
    )
    ancestor_pairs = union(
        [
            terminology.ancestors(inputs["concept_links"]),
            concepts.selectExpr("id AS concept_id", "id AS ancestor_id"),
        ]
    )
    # The collected sets are bounded by the size of the terminology.
    lineages = as_lookup(
        summarise(ancestor_pairs, ["concept_id"], lineage="collect_set(ancestor_id)")
    )

    usage = materialise(
        lineages.join(
            summarise(events, ["concept_id"], events="count(*)"), "concept_id", "left"
        )
    )
    subtree_counts = summarise(
        usage.selectExpr(
            "concept_id AS member",
            "coalesce(events, 0) AS events",
            "explode(lineage) AS concept_id",
        ),
        ["concept_id"],
        subtree_concepts="count(*)",
        own_events="sum(if(member = concept_id, events, 0))",
        subtree_events="sum(events)",
    )
    # Events fan out to one row per ancestor after the shuffle, so size tasks by that row count, not by shuffle bytes.
    num_tasks = max(
        ceil(
            scalar(usage, "coalesce(sum(events * size(lineage)), 0)") / PAIRS_PER_TASK
        ),
        get_partition_count(spark),
    )
    patient_concepts = events.selectExpr(*PATIENT_KEY, "concept_id")
    if fits_broadcast(lineages):
        patient_concepts = (
            patient_concepts.repartition(num_tasks, *PATIENT_KEY)
            .distinct()
            .join(lineages, "concept_id")
        )
    else:
        patient_concepts = (
            patient_concepts.distinct()
            .join(lineages, "concept_id")
            .repartition(num_tasks, *PATIENT_KEY)
        )
    by_patient = summarise(
        patient_concepts,
        PATIENT_KEY,
        lineage="array_distinct(flatten(collect_list(lineage)))",
    )
    patient_ancestors = by_patient.selectExpr("explode(lineage) AS concept_id")
    patient_counts = summarise(
        patient_ancestors, ["concept_id"], subtree_patients="count(*)"
    )
    return subtree_counts.join(patient_counts, "concept_id", "left").fillna(
        0, ["subtree_patients"]
    )


def condition_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the concepts and patients shared by each pair of conditions in the full rule library.

    Shared concepts indicate overlapping definitions, while shared patients indicate co-occurring conditions.
    `patient_jaccard` is the number of patients with both conditions divided by the number with either.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    rules = terminology.clinical_rules(inputs["code_rules"], categories=None)
    set_ids = materialise(
        summarise(
            rules, ["category"], set_number="row_number() OVER (ORDER BY category) - 1"
        )
    )
    codes = as_lookup(
        terminology.expand_rules(
            rules.join(set_ids, "category"), inputs["concept_links"], ["set_number"]
        )
    )
    memberships = union(
        [
            extend(codes, unit="'concept'"),
            inputs["clinical_events"]
            .join(codes, "concept_id")
            .selectExpr(*PATIENT_KEY, "set_number", "'patient' AS unit"),
        ]
    )
    overlaps = materialise(
        summarise(
            count_shared_items(
                memberships, ["unit"], ["concept_id", *PATIENT_KEY], set_ids.count()
            ),
            ["first_set", "second_set"],
            shared_concepts="sum(if(unit = 'concept', shared, 0))",
            shared_patients="sum(if(unit = 'patient', shared, 0))",
        )
    )
    patient_counts = overlaps.where("first_set = second_set").selectExpr(
        "first_set AS set_number", "shared_patients"
    )
    conditions = set_ids.join(patient_counts, "set_number")
    return (
        overlaps.where("first_set < second_set")
        .join(conditions.toDF("first_set", "condition_a", "patients_a"), "first_set")
        .join(conditions.toDF("second_set", "condition_b", "patients_b"), "second_set")
        .selectExpr(
            "condition_a",
            "condition_b",
            "shared_concepts",
            "shared_patients",
            f"{safe_divide('shared_patients', 'patients_a + patients_b - shared_patients')} AS patient_jaccard",
        )
    )


def listed_code_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the usage of each listed clinical code and the number of indicators that depend solely on it.

    Only events that pass load validation are counted, and unused codes have zero counts. `sole_indicators` is the
    number of indicators that would be lost if the code were removed from its category.
    """
    network = Network.open(spark, input_dir)
    code_key = ["category", "concept_id"]
    by_indicator = summarise(
        network.tagged_facts(CLINICAL_CATEGORIES),
        [*INDICATOR_KEY, "concept_id"],
        records="count(*)",
    )
    by_patient = summarise(
        extend(
            by_indicator.repartition(*PATIENT_KEY, "category"),
            alone=f"count(*) {over(INDICATOR_KEY)} = 1",
        ),
        [*code_key, *PATIENT_KEY],
        records="sum(records)",
        sole_indicators="count_if(alone)",
        last_used="max(indicator_date)",
    )
    count_exprs = {
        "records": "sum(records)",
        "patients": "count(*)",
        "practices": "count(DISTINCT practice_id)",
        "sole_indicators": "sum(sole_indicators)",
    }
    usage = summarise(by_patient, code_key, **count_exprs, last_used="max(last_used)")
    return network.concept_codes.join(usage, code_key, "left").fillna(
        0, list(count_exprs)
    )


def compare_rule_versions(
    network: Network, store: TableStore, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Count the indicators kept, gained or made stale by a change to `clinical_rules`, per category and practice.

    Also writes the concepts added to and removed from each category to the store.
    """
    rules = union([extend(old_rules, is_new="false"), extend(new_rules, is_new="true")])
    expanded = terminology.expand_rules(
        rules, network.inputs["concept_links"], ["category", "is_new"]
    )
    codes = as_lookup(
        summarise(
            expanded,
            ["category", "concept_id"],
            in_old="bool_or(NOT is_new)",
            in_new="bool_or(is_new)",
        )
    )
    store.replace(
        CODE_LIST_CHANGES,
        extend(
            codes.where("in_old != in_new"), change="if(in_new, 'added', 'removed')"
        ),
    )
    tagged_events = tag_events(
        network.inputs["clinical_events"], codes, network.coverage, network.study
    )
    return summarise(
        summarise(
            tagged_events,
            INDICATOR_KEY,
            in_old="bool_or(in_old)",
            in_new="bool_or(in_new)",
        ),
        ["category", "practice_id"],
        kept="count_if(in_old AND in_new)",
        gained="count_if(NOT in_old)",
        stale="count_if(NOT in_new)",
    )


def code_list_change_impact(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the impact on an append-only store of moving from 'subtree' rules alone to the full clinical rules.

    Use `compare_rule_versions` to compare any two versions.
    """
    network = Network.open(spark, input_dir)
    rules = terminology.clinical_rules(network.inputs["code_rules"])
    return compare_rule_versions(
        network, TableStore(spark, store_dir), rules.where("element = 'subtree'"), rules
    )


def code_list_suggestions(
    spark: SparkSession, input_dir: str, top: int = 20, min_together: int = 5
) -> DataFrame:
    """Return the `top` unlisted concepts for each clinical code list, ranked by visit co-occurrence lift.

    A visit is one patient on one date. Concepts that co-occur with the category in fewer than `min_together` visits
    are excluded as too rare. The results are candidates for curators to review when looking for missing codes.
    """
    network = Network.open(spark, input_dir)
    bitmasks = {
        category: 1 << position for position, category in enumerate(CLINICAL_CATEGORIES)
    }
    codes = terminology.concept_codes(
        network.inputs["code_rules"], network.inputs["concept_links"]
    )
    concept_masks = as_lookup(
        summarise(
            codes, ["concept_id"], listed_in=f"bit_or({recode('category', bitmasks)})"
        )
    )
    events = network.inputs["clinical_events"].where(
        "event_date IS NOT NULL AND concept_id != 0"
    )
    # collect_set deduplicates codes, so repeated rows in a visit do not grow its set.
    visits = summarise(
        events.join(concept_masks, "concept_id", "left"),
        [*PATIENT_KEY, "event_date"],
        concepts="collect_set(concept_id)",
        categories="coalesce(bit_or(listed_in), 0)",
    )
    # Add the sentinel concept ID 0 to every visit, so that its counts give the visit totals.
    visit_concepts = visits.selectExpr(
        "categories", "explode(array_append(concepts, 0L)) AS concept_id"
    )
    visits_by_mask = summarise(
        visit_concepts, ["concept_id", "categories"], visits="count(*)"
    )
    cooccurrences = materialise(
        summarise(
            visits_by_mask.selectExpr(
                "*",
                f"posexplode({array_literal(CLINICAL_CATEGORIES)}) AS (bit, category)",
            ),
            ["category", "bit", "concept_id"],
            together="sum(visits * getbit(categories, bit))",
            concept_visits="sum(visits)",
        )
    )
    totals = cooccurrences.where("concept_id = 0").selectExpr(
        "category", "together AS category_visits", "concept_visits AS all_visits"
    )
    candidates = (
        cooccurrences.where(f"concept_id != 0 AND together >= {min_together}")
        .join(concept_masks, "concept_id", "left")
        .where("getbit(coalesce(listed_in, 0), bit) = 0")
    )
    # Within a category, this ratio ranks the same as lift. A scale of 25 avoids the false ties that doubles would give.
    ratio = "CAST(together AS decimal(38, 25)) / CAST(concept_visits AS decimal(13, 0))"
    ranked = extend(
        candidates,
        place=f"row_number() {over(['category'], f'{ratio} DESC, concept_id')}",
    )
    return (
        ranked.where(f"place <= {top}")
        .join(totals, "category")
        .selectExpr(
            "category",
            "concept_id",
            "place",
            "together",
            "concept_visits",
            "double(together) * all_visits / (double(category_visits) * concept_visits) AS lift",
        )
    )
