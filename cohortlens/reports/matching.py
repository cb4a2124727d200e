"""Case-control matching of incident asthma cases for research.

Joining each case to all its candidates would pair it with most patients in a large practice. To avoid that fan-out,
candidates are bucketed by birth date and each case is joined only to the nearest non-empty buckets on either side.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import week_number_expr, year_week
from cohortlens.operators.frames import extend, over, so_far, summarise, union, within
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.operators.spans import SPAN_COLUMNS
from cohortlens.plans.cohort import asthma_episodes
from cohortlens.plans.network import Network, Topic
from cohortlens.sources.inputs import PATIENT_KEY

_STRATUM = ("practice_id", "sex", "week")


def matched_control_cohort(
    spark: SparkSession,
    input_dir: str,
    controls_per_case: int = 4,
    max_gap_days: int = 1826,
) -> DataFrame:
    """Match each incident asthma case to the `controls_per_case` controls of the same practice and sex nearest in age.

    The index week is the case's first incident week. Controls have no asthma diagnosis up to that week and are born
    within `max_gap_days` of the case. Ties are broken by lowest id. A case without `candidates` keeps one row with
    `match_rank` 0. Controls are matched with replacement and may later become cases.
    """
    network = Network.open(spark, input_dir)
    spans = materialise(
        network.patient_spans(Topic.ASTHMA).select(
            *PATIENT_KEY, *SPAN_COLUMNS, "sex", "birthday", "incident"
        )
    )
    onsets = summarise(
        spans.where("incident"),
        PATIENT_KEY,
        onset="min(struct(first_week AS week, sex, birthday))",
    )
    cases = materialise(onsets.select(*PATIENT_KEY, "onset.*"))
    control_pool = _find_control_candidates(spans, network.inputs["episodes"], cases)

    bucket_keys = [*_STRATUM, "birthday"]
    buckets = materialise(
        extend(
            summarise(
                union([control_pool, cases]), bucket_keys, births="count(control_id)"
            ),
            candidates=f"sum(births) {within(_STRATUM, 'birthday', -max_gap_days, max_gap_days)}",
            occupied=f"count_if(births > 0) {so_far(_STRATUM, 'birthday')}",
        )
    )
    top_controls = extend(
        control_pool, turn=f"row_number() {over(bucket_keys, 'control_id')}"
    ).where(f"turn <= {controls_per_case}")
    indexed_controls = top_controls.join(buckets, bucket_keys).selectExpr(
        *_STRATUM, "occupied", "control_id", "birthday AS born"
    )
    indexed_cases = cases.join(buckets, bucket_keys)
    exploded_cases = extend(
        indexed_cases,
        occupied=f"explode(sequence(occupied - {controls_per_case - 1}, occupied + {controls_per_case}))",
    )
    candidate_pairs = extend(
        exploded_cases.join(indexed_controls, [*_STRATUM, "occupied"]),
        gap_days="abs(datediff(born, birthday))",
    )
    ranked_pairs = candidate_pairs.where(f"gap_days <= {max_gap_days}").selectExpr(
        *PATIENT_KEY,
        "control_id",
        "gap_days",
        f"row_number() {over(PATIENT_KEY, 'gap_days, control_id')} AS match_rank",
    )
    return indexed_cases.join(
        ranked_pairs.where(f"match_rank <= {controls_per_case}"),
        list(PATIENT_KEY),
        "left",
    ).selectExpr(
        *PATIENT_KEY,
        f"{year_week('week')} AS index_week",
        "candidates",
        "coalesce(match_rank, 0) AS match_rank",
        "control_id",
        "gap_days",
    )


def _find_control_candidates(
    spans: DataFrame, episodes: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return patients with no asthma episode to date, for each `week` with a case of the same practice and sex."""
    first_diagnoses = summarise(
        asthma_episodes(episodes),
        PATIENT_KEY,
        diagnosed_week=week_number_expr("min(start_date)"),
    )
    case_weeks_lookup = as_lookup(
        summarise(cases, ["practice_id", "sex"], case_weeks="collect_set(week)")
    )
    eligible_weeks_expr = "filter(case_weeks, week -> week >= first_week AND week <= least(last_week, diagnosed_week - 1))"
    return (
        spans.join(first_diagnoses, list(PATIENT_KEY), "left")
        .join(case_weeks_lookup, ["practice_id", "sex"])
        .selectExpr(
            "practice_id",
            "sex",
            "birthday",
            "patient_id AS control_id",
            f"explode({eligible_weeks_expr}) AS week",
        )
    )
