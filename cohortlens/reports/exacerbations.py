"""Reports on exacerbation episodes: rates, preceding infections, relapse and follow-up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortlens.functions.dates import iso_year, week_end_date, week_number_expr
from cohortlens.functions.expressions import literal, stack
from cohortlens.functions.statistics import safe_divide
from cohortlens.operators.frames import extend, over, so_far, summarise
from cohortlens.operators.periods import OPEN_END, merge_periods
from cohortlens.plans.cohort import asthma_episodes
from cohortlens.plans.exacerbations import (
    EXACERBATION_CATEGORIES,
    FLAGS,
    day_range_window,
    illness_episodes,
    link_triggers,
)
from cohortlens.plans.indicators import has_category
from cohortlens.plans.network import Network, Topic
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.study import HOSPITAL_CONTACTS, INFECTIONS, REVIEW, TRIGGERS


def _last_reported_day(network: Network) -> str:
    """Return the latest reported week's Sunday as SQL, or a null date if there is none, so comparisons match no rows."""
    return literal(week_end_date(network.weeks[-1])) if network.weeks else "date(NULL)"


def hospital_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each day with a coded attack or prednisolone issue, flagging hospital contacts within a week of it.

    Includes all patients, regardless of registration or diagnosis. One contact can be linked to several
    triggers.
    """
    network = Network.open(spark, input_dir)
    triggers = link_triggers(
        network.patient_days(*EXACERBATION_CATEGORIES), network.study
    )
    return triggers.selectExpr(*PATIENT_KEY, "indicator_date AS trigger_date", *FLAGS)


def exacerbation_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionise each patient's triggers into episodes, so that each exacerbation is counted once.

    A gap of more than 28 days starts a new episode. `exacerbation_class` is the most severe class in the episode.
    """
    network = Network.open(spark, input_dir)
    return illness_episodes(
        network.patient_days(*EXACERBATION_CATEGORIES), network.study
    )


def exacerbation_person_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exacerbations per 100 person-years for each practice and calendar year.

    A patient is at risk while registered and diagnosed with asthma. Unlike the weekly measures, this counts each
    episode once, uses exact days at risk and applies no lead-in.
    """
    network = Network.open(spark, input_dir)
    exacerbations = illness_episodes(
        network.patient_days(*EXACERBATION_CATEGORIES), network.study
    )
    start = literal(network.study.start)
    end = _last_reported_day(network)
    overlaps_study = f"start_date <= {end} AND end_date >= {start}"
    registration_periods = merge_periods(
        network.inputs["registrations"], PATIENT_KEY
    ).where(overlaps_study)
    asthma_periods = merge_periods(
        asthma_episodes(network.inputs["episodes"]), PATIENT_KEY
    ).where(overlaps_study)
    at_risk_periods = (
        registration_periods.alias("r")
        .join(asthma_periods.alias("d"), list(PATIENT_KEY))
        .selectExpr(
            *PATIENT_KEY,
            f"greatest(r.start_date, d.start_date, {start}) AS from_date",
            f"least(r.end_date, d.end_date, {end}) AS to_date",
        )
        .where("from_date <= to_date")
    )
    periods_by_year = extend(
        at_risk_periods.selectExpr(
            "*", "explode(sequence(year(from_date), year(to_date))) AS calendar_year"
        ),
        from_date="greatest(from_date, make_date(calendar_year, 1, 1))",
        to_date="least(to_date, make_date(calendar_year, 12, 31))",
    )
    onsets = exacerbations.selectExpr(
        "practice_id AS ill_practice",
        "patient_id AS ill_patient",
        "start_date AS onset",
    )
    join_condition = "practice_id = ill_practice AND patient_id = ill_patient AND onset BETWEEN from_date AND to_date"
    period_counts = summarise(
        periods_by_year.join(onsets, expr(join_condition), "left"),
        [*PATIENT_KEY, "calendar_year", "from_date", "to_date"],
        onsets="count(onset)",
    )
    yearly_totals = summarise(
        period_counts,
        ["practice_id", "calendar_year"],
        patients="count(DISTINCT patient_id)",
        person_days="sum(datediff(to_date, from_date) + 1)",
        exacerbations="sum(onsets)",
    )
    return extend(
        yearly_totals, rate_per_100_years="exacerbations * 36525 / person_days"
    )


def time_to_next_exacerbation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute Kaplan-Meier curves of days from first to second exacerbation, stratified by the first one's class.

    Follow-up is censored at the end of the registration covering the first episode's end date, or on the last
    reported day if that is earlier.
    """
    network = Network.open(spark, input_dir)
    exacerbations = illness_episodes(
        network.patient_days(*EXACERBATION_CATEGORIES), network.study
    )
    end = _last_reported_day(network)
    first_episodes = (
        extend(
            exacerbations,
            relapse_date=f"lead(start_date) {over(PATIENT_KEY, 'episode_number')}",
        )
        .where(f"episode_number = 1 AND end_date < {end}")
        .selectExpr(
            *PATIENT_KEY, "exacerbation_class", "end_date AS day_zero", "relapse_date"
        )
    )
    spells = summarise(
        network.inputs["registrations"],
        [*PATIENT_KEY, "start_date"],
        end_date=f"max(coalesce(end_date, {OPEN_END}))",
    )
    active_spells = first_episodes.join(spells, list(PATIENT_KEY)).where(
        "start_date <= day_zero AND end_date > day_zero"
    )
    outcomes = summarise(
        active_spells,
        first_episodes.columns,
        followed_until=f"least(max(end_date), {end})",
    ).selectExpr(
        "exacerbation_class",
        "datediff(least(relapse_date, followed_until), day_zero) AS day_number",
        "coalesce(relapse_date <= followed_until, false) AS relapsed",
    )
    group_cols = ["exacerbation_class"]
    daily_counts = summarise(
        outcomes,
        [*group_cols, "day_number"],
        relapses="count_if(relapsed)",
        censored="count_if(NOT relapsed)",
    )
    # The logarithm is undefined when all at-risk patients relapse, which can only happen on a curve's last day.
    survival_expr = f"if(relapses = at_risk, 0D, exp(sum(log1p(-relapses / at_risk)) {so_far(group_cols, 'day_number')}))"
    return extend(
        daily_counts,
        at_risk=f"sum(relapses + censored) {so_far(group_cols, 'day_number DESC')}",
    ).selectExpr(
        *group_cols,
        "day_number",
        "at_risk",
        "relapses",
        "censored",
        f"{survival_expr} AS survival",
    )


def review_after_exacerbation(
    spark: SparkSession, input_dir: str, follow_up_days: int = 28
) -> DataFrame:
    """Compute the share of exacerbations reviewed within `follow_up_days` of onset, and the median wait.

    One row per practice and class. Exacerbations with an incomplete follow-up window are excluded.
    """
    network = Network.open(spark, input_dir)
    exacerbations = illness_episodes(
        network.patient_days(*EXACERBATION_CATEGORIES, REVIEW),
        network.study,
        next_review=f"min(if({has_category(REVIEW)}, indicator_date, NULL)) {day_range_window(0, follow_up_days)}",
    )
    return summarise(
        exacerbations.where(
            f"date_add(start_date, {follow_up_days}) <= {_last_reported_day(network)}"
        ),
        ["practice_id", "exacerbation_class"],
        exacerbations="count(*)",
        followed_up="count(next_review)",
        follow_up_rate="count(next_review) / count(*)",
        # An exact median is cheap here: it stores one counter per distinct wait, and follow_up_days bounds the wait.
        median_wait_days="median(datediff(next_review, start_date))",
    )


def infection_before_exacerbation(
    spark: SparkSession, input_dir: str, window_days: int = 14
) -> DataFrame:
    """Run a case-crossover analysis of infections in the `window_days` before an exacerbation.

    The preceding window of the same length is each patient's control period.
    """
    network = Network.open(spark, input_dir)
    windows = {
        "recent": day_range_window(-window_days, -1),
        "control": day_range_window(-2 * window_days, -window_days - 1),
    }
    exacerbations = illness_episodes(
        network.patient_days(*EXACERBATION_CATEGORIES, *INFECTIONS),
        network.study,
        **{
            name: f"coalesce(bit_or(categories) {window}, 0)"
            for name, window in windows.items()
        },
    )
    exposures = [
        (
            literal(name),
            has_category(name, among="recent"),
            has_category(name, among="control"),
        )
        for name in INFECTIONS
    ]
    contingency_table = summarise(
        exacerbations.selectExpr(
            "exacerbation_class", stack(exposures, "category", "recent", "control")
        ),
        ["category", "exacerbation_class"],
        recent_only="count_if(recent AND NOT control)",
        control_only="count_if(control AND NOT recent)",
        both_windows="count_if(recent AND control)",
        neither="count_if(NOT recent AND NOT control)",
    )
    return extend(
        contingency_table, odds_ratio=safe_divide("recent_only", "control_only")
    )


def unlinked_hospital_contacts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count asthma patients' hospital contacts with no linked trigger, per practice, ISO year and category.

    Unlinked contacts are excluded from every measure. A high share suggests that the practice under-codes attacks.
    """
    network = Network.open(spark, input_dir)
    link_window = day_range_window(
        -network.study.hospital_link_days, network.study.hospital_link_days
    )
    days = extend(
        network.patient_days(*EXACERBATION_CATEGORIES),
        linked=f"bool_or({has_category(*TRIGGERS)}) {link_window}",
    )
    unpivot_expr = stack(
        [(literal(category), has_category(category)) for category in HOSPITAL_CONTACTS],
        "category",
        "happened",
    )
    contacts = days.selectExpr(
        *PATIENT_KEY,
        "linked",
        f"{week_number_expr('indicator_date')} AS week",
        unpivot_expr,
    ).where("happened")
    asthma_spans = network.patient_spans(Topic.ASTHMA).where("prevalent")
    asthma_contacts = contacts.join(asthma_spans, list(PATIENT_KEY)).where(
        "week >= first_week AND week <= last_week"
    )
    return summarise(
        extend(asthma_contacts, iso_year=iso_year("week")),
        ["practice_id", "iso_year", "category"],
        contacts="count(*)",
        unlinked="count_if(NOT linked)",
        unlinked_share="count_if(NOT linked) / count(*)",
    )
