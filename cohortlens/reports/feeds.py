"""Data quality reports on source feed coverage, latency and consistency."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import (
    completed_years,
    date_range,
    week_start_date,
    monday,
    week_columns,
    week_number_expr,
    year_week,
)
from cohortlens.functions.expressions import case_when, literal, stack
from cohortlens.functions.text import is_blank, parse_code
from cohortlens.operators.frames import extend, over, so_far, summarise, union
from cohortlens.operators.overlap import count_shared_items
from cohortlens.operators.periods import merge_periods
from cohortlens.operators.placement import as_lookup
from cohortlens.operators.spans import consecutive_runs, explode_weeks, running_totals
from cohortlens.plans.cohort import qualifying_spells
from cohortlens.plans.indicators import (
    DIFFERENTIAL,
    INDICATOR_KEY,
    candidates,
    preferred_age,
)
from cohortlens.plans.network import Network
from cohortlens.plans.reporting import calendar, full_practice_weeks, usage_weeks
from cohortlens.sources.inputs import PATIENT_KEY, Inputs
from cohortlens.study import CLINICAL_CATEGORIES, DRUG_CATEGORIES


def reporting_weeks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ISO weeks from the study start to the latest processed week, with practice counts.

    A week is reported once any source fully covers it, or a later week, and the usage script has run after
    the start of that week's Sunday. `practices` counts the practices with full coverage that week and may be 0.
    """
    network = Network.open(spark, input_dir)
    practice_counts = summarise(
        full_practice_weeks(network.inputs["practice_usage"]),
        ["week"],
        practices="count(*)",
    )
    return (
        calendar(spark, network.weeks)
        .join(practice_counts, "week", "left")
        .selectExpr(
            *week_columns(),
            f"{monday(f'week - {network.study.lead_in_weeks}')} AS lead_in_start",
            f"{date_range()} AS date_range",
            "coalesce(practices, 0) AS practices",
        )
    )


def event_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid coded events tagged with study categories, one row per source, patient, day and category.

    Rows are not yet deduplicated across sources. Each has the lowest `age`, the first extract date and the
    number of source `records`.
    """
    return candidates(
        Network.open(spark, input_dir).tagged_facts(CLINICAL_CATEGORIES)
    ).drop("route")


def drug_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid prescriptions tagged with drug classes, one row per source, route, patient, day and class.

    `route` indicates whether the vendor code or the product code matched; one prescription can match on both.
    """
    return candidates(Network.open(spark, input_dir).tagged_facts(DRUG_CATEGORIES))


def source_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count shared indicators and patient age conflicts for each pair of sources.

    One row per category and pair, where `first_source` is loaded first. When ages conflict, load order
    determines which is stored.
    """
    network = Network.open(spark, input_dir)
    tagged_facts = network.tagged_facts()
    source_ranks = network.sources.selectExpr(
        "data_source", "load_rank - 1 AS set_number"
    )
    source_indicators = summarise(
        tagged_facts.join(source_ranks, "data_source"),
        [*INDICATOR_KEY, "set_number"],
        age=preferred_age(),
    )
    duplicates = extend(
        source_indicators, holders=f"count(*) {over(INDICATOR_KEY)}"
    ).where("holders > 1")
    # Count matches with and without age in the key; the difference is the number of age conflicts.
    items = duplicates.selectExpr(
        "*", stack([("false", "-1"), ("true", "age")], "with_age", "item_age")
    )
    overlaps = count_shared_items(
        items,
        ["category", "with_age"],
        [*PATIENT_KEY, "indicator_date", "item_age"],
        source_ranks.count(),
    )
    pair_counts = summarise(
        overlaps.where("first_set < second_set"),
        ["category", "first_set", "second_set"],
        shared_keys="sum(if(with_age, 0, shared))",
        age_conflicts="sum(if(with_age, -shared, shared))",
    )
    return (
        pair_counts.join(source_ranks.toDF("first_source", "first_set"), "first_set")
        .join(source_ranks.toDF("second_source", "second_set"), "second_set")
        .selectExpr(
            "category", "first_source", "second_source", "shared_keys", "age_conflicts"
        )
    )


def registration_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events per practice that have an unknown patient, fall outside registration or contradict the birth date.

    Includes every dated event from any source. Weekly measures cover only registered patients, so high counts mean
    that a practice's event and registration data describe different populations.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    birth_dates = summarise(
        inputs["registrations"], PATIENT_KEY, known="true", birthday="min(birthday)"
    )
    # Merged spells are disjoint and non-adjacent, so the date range bounds the size of each patient's array.
    spells = summarise(
        merge_periods(inputs["registrations"], PATIENT_KEY),
        PATIENT_KEY,
        spells="collect_list(struct(start_date, end_date))",
    )
    patient_lookup = as_lookup(birth_dates.join(spells, list(PATIENT_KEY), "left"))
    events = (
        inputs["clinical_events"]
        .where("event_date IS NOT NULL")
        .join(patient_lookup, list(PATIENT_KEY), "left")
    )
    flagged_events = events.selectExpr(
        "practice_id",
        "known",
        "exists(spells, spell -> event_date >= spell.start_date AND event_date <= spell.end_date) AS covered",
        f"{completed_years('birthday', 'event_date')} AS true_age",
        "age IS NOT NULL AND (event_date < birthday OR age != true_age) AS wrong_age",
    )
    return summarise(
        flagged_events,
        ["practice_id"],
        events="count(*)",
        unknown_patient="count_if(known IS NULL)",
        outside_registration="count_if(known AND covered IS NOT TRUE)",
        age_mismatch="count_if(wrong_age)",
    )


def reporting_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each practice's runs of consecutive weeks without figures, from its first full week onwards.

    `reason` is 'missing' if no source lists the week, 'part_week' if none covers all its days, and
    'no_patients' if the denominator is zero. A practice whose `has_key` is false is never published.
    """
    network = Network.open(spark, input_dir)
    inputs, weeks = network.inputs, network.weeks
    join_keys = ["practice_id", "week"]
    reported_usage = usage_weeks(inputs["practice_usage"]).where(
        f"week >= {weeks.start} AND week < {weeks.stop}"
    )
    coverage = summarise(reported_usage, join_keys, is_full="bool_or(NOT is_part_week)")
    expected_spans = summarise(
        coverage.where("is_full"),
        ["practice_id"],
        first_week="min(week)",
        last_week=str(weeks.stop - 1),
    )
    spells = qualifying_spells(inputs["registrations"], weeks, network.study)
    spell_counts = running_totals(spells, ["practice_id"], {"spells": "1"}).where(
        "spells > 0"
    )
    gap_conditions = {
        "missing": "is_full IS NULL",
        "part_week": "NOT is_full",
        "no_patients": "spells IS NULL",
    }
    practice_weeks = (
        explode_weeks(expected_spans)
        .join(coverage, join_keys, "left")
        .join(explode_weeks(spell_counts), join_keys, "left")
    )
    gaps = extend(practice_weeks, reason=case_when(gap_conditions)).where(
        "reason IS NOT NULL"
    )
    return (
        consecutive_runs(gaps, ["practice_id", "reason"])
        .join(inputs["practice_keys"], "practice_id", "left")
        .selectExpr(
            "practice_id",
            f"{year_week('first_week')} AS first_week",
            f"{year_week('last_week')} AS last_week",
            "weeks",
            "reason",
            "practice_key IS NOT NULL AS has_key",
        )
    )


def delay_counts(network: Network) -> DataFrame:
    """Count the differential feed's `indicators` by reported `week`, category and `delay_weeks` to first arrival."""
    tagged_facts = network.tagged_facts()
    start, stop = (
        literal(week_start_date(week))
        for week in (network.weeks.start, network.weeks.stop)
    )
    differential_sources = network.sources.where(f"kind = {literal(DIFFERENTIAL)}")
    facts = tagged_facts.where(
        f"indicator_date >= {start} AND indicator_date < {stop}"
    ).join(differential_sources, "data_source")
    arrivals = summarise(
        facts, INDICATOR_KEY, arrived_on="min(extract_date)"
    ).selectExpr(
        "category",
        f"{week_number_expr('indicator_date')} AS week",
        f"{week_number_expr('arrived_on')} - week AS delay_weeks",
    )
    return summarise(
        arrivals, ["week", "category", "delay_weeks"], indicators="count(*)"
    )


def arrival_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the differential feed's arrival delay distribution, to assess the completeness of recent weeks.

    One row per week, category and delay. `cumulative_share` is the fraction of that week's indicators that
    arrived within `delay_weeks`.
    """
    partition_cols = ["week", "category"]
    return delay_counts(Network.open(spark, input_dir)).selectExpr(
        f"{year_week('week')} AS year_week",
        "category",
        "delay_weeks",
        "indicators",
        f"sum(indicators) {so_far(partition_cols, 'delay_weeks')} / sum(indicators) {over(partition_cols)} AS cumulative_share",
    )


def unknown_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the event and product codes that cannot be parsed or are missing from the terminology.

    These codes cannot match any code list. `problem` is 'malformed' for text that is not a 64-bit integer and
    'unknown' for an id without a term, which often means that the terminology release is out of date.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    known_concepts = as_lookup(
        inputs["concept_terms"].selectExpr("concept_id").distinct()
    )
    passthrough_cols = ["practice_id", "extract_date"]
    unmatched_events = (
        inputs["clinical_events"]
        .where("concept_id != 0")
        .join(known_concepts, "concept_id", "left_anti")
    )
    unmatched_products = (
        inputs["prescriptions"]
        .where(f"NOT {is_blank('product_code')}")
        .selectExpr(
            *passthrough_cols,
            "trim(product_code) AS code",
            f"{parse_code('product_code')} AS concept_id",
        )
        .join(known_concepts, "concept_id", "left_anti")
    )
    unmatched_codes = union(
        [
            unmatched_events.selectExpr(
                *passthrough_cols,
                "concept_id",
                "'clinical_events' AS table_name",
                "string(concept_id) AS code",
            ),
            extend(unmatched_products, table_name="'prescriptions'"),
        ]
    )
    return summarise(
        extend(
            unmatched_codes, problem="if(concept_id IS NULL, 'malformed', 'unknown')"
        ),
        ["table_name", "code", "problem"],
        records="count(*)",
        practices="count(DISTINCT practice_id)",
        first_extract_date="min(extract_date)",
    )


def drug_coding_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the indicators matched by vendor code, product code or both, per practice and drug class.

    `vendor_only` and `product_only` count the indicators that would be lost by dropping that route. `agreement` is
    the share matched by both.
    """
    tagged_facts = Network.open(spark, input_dir).tagged_facts(DRUG_CATEGORIES)
    route_flags = summarise(
        tagged_facts,
        INDICATOR_KEY,
        vendor="bool_or(route = 'vendor')",
        product="bool_or(route = 'product')",
    )
    return summarise(
        route_flags,
        ["practice_id", "category"],
        both_routes="count_if(vendor AND product)",
        vendor_only="count_if(NOT product)",
        product_only="count_if(NOT vendor)",
        agreement="count_if(vendor AND product) / count(*)",
    )
