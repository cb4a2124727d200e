"""Compare practices with each other and with the network over time."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import iso_year, year_week
from cohortlens.functions.expressions import case_when, literal
from cohortlens.functions.statistics import safe_divide, rounded_quotient
from cohortlens.operators.frames import extend, summarise, within
from cohortlens.operators.peers import leave_one_out_total, with_week_totals
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.operators.ranking import number_rows, quantile
from cohortlens.operators.spans import consecutive_runs, explode_weeks, running_totals
from cohortlens.plans import rates
from cohortlens.plans.network import Network, Topic
from cohortlens.plans.practice_weeks import (
    DEVIATION_COLUMNS,
    RATIO_MOMENTS,
    with_ratio_deviations,
)
from cohortlens.study import AGE_BAND_MEASURES, NO_EXACERBATION, PREVALENCE, StudyConfig

_YEAR_WEEK = f"{year_week('week')} AS year_week"
_QUARTILES = {"lower_quartile": 0.25, "median_rate": 0.5, "upper_quartile": 0.75}


def measure_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each measure's numerator and denominator for every expected practice and for the rest of the network.

    A practice is expected in every week that a source fully covers. If it has no patients that week, its counts
    are null and its 'Network' row covers the whole network.
    """
    network = Network.open(spark, input_dir)
    measures = network.study.measures
    counts = rates.with_network(network.expected_counts(measures)).selectExpr(
        "*", _YEAR_WEEK
    )
    return rates.unpivot_measures(rates.unpivot_scopes(counts), measures).selectExpr(
        "year_week", "practice_id", "scope", "measure", "numerator", "denominator"
    )


def standardised_rates(
    spark: SparkSession, input_dir: str, study: StudyConfig | None = None
) -> DataFrame:
    """Compute weekly practice and network asthma prevalence, directly standardised to the study's standard population.

    This makes practices with different age distributions comparable. `numerator` and `denominator` are the crude
    counts, and `rate` is the weighted sum of the age-specific rates, rounded to four decimal places.
    """
    network = Network.open(spark, input_dir, study)
    counts = rates.with_network(
        network.expected_counts(list(AGE_BAND_MEASURES.values()))
    )
    return rates.unpivot_measures(
        rates.unpivot_scopes(counts), [], network.study.standard_population
    ).selectExpr(
        _YEAR_WEEK,
        "practice_id",
        "scope",
        "numerator",
        "denominator",
        "standardised AS rate",
    )


def prevalence_vs_network(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each practice's weekly asthma prevalence with that of the rest of the network.

    `verdict` is 'above' or 'below' if the practice's confidence interval excludes the network rate, 'similar'
    otherwise, and null if either rate is null. Only the patient and disease registers are read, so no indicator
    load is required.
    """
    counts = rates.with_network(
        Network.open(spark, input_dir).expected_counts([PREVALENCE])
    )
    verdict_conditions = {
        "above": "lci > network_rate",
        "below": "uci < network_rate",
        "similar": "rate IS NOT NULL AND network_rate IS NOT NULL",
    }
    return _with_both_rates(
        rates.unpivot_measures(counts, [PREVALENCE], prefixes=rates.BOTH_SCOPES)
    ).selectExpr(
        _YEAR_WEEK,
        "practice_id",
        "numerator AS asthma_patients",
        "denominator AS patients",
        "network_numerator AS network_asthma_patients",
        "network_denominator AS network_patients",
        "rate",
        "lci",
        "uci",
        "network_rate",
        f"{case_when(verdict_conditions)} AS verdict",
    )


def disclosure_safe_rates(
    spark: SparkSession, input_dir: str, band_width: int = 6, min_bands: int = 5
) -> DataFrame:
    """Compute crude rates for practices with a key and the whole network, with midpoint rounding for disclosure control.

    Each non-zero count is rounded to the midpoint of its band: by default 1 to 6 become 3, 7 to 12 become 9, and so on.
    The 'WholeNetwork' rows are identical for every practice, which prevents disclosure by differencing. The rate is
    null unless the denominator exceeds `min_bands` bands, since rounding error would otherwise dominate.
    """
    network = Network.open(spark, input_dir)
    measures = network.study.measures
    count_columns = rates.count_columns(measures)
    totals = with_week_totals(network.expected_counts(measures), count_columns)
    counts = totals.withColumnsRenamed(
        {f"all_{name}": rates.NETWORK + name for name in count_columns}
    )
    published_counts = rates.prepare_for_publication(
        counts, network.inputs["practice_keys"]
    )
    rounded_counts = {
        column: f"if({column} = 0, 0, ceil({column} / {band_width}) * {band_width} - {band_width // 2})"
        for column in ("numerator", "denominator")
    }
    return extend(
        rates.unpivot_measures(rates.unpivot_scopes(published_counts), measures),
        **rounded_counts,
    ).selectExpr(
        "year_week",
        "practice_key",
        "if(scope = 'Practice', scope, 'WholeNetwork') AS scope",
        "measure",
        *rounded_counts,
        f"if(denominator > {min_bands * band_width}, {rounded_quotient(*rounded_counts)}, NULL) AS rate",
    )


def network_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each measure's weekly network-wide rate, with a four-week pooled rate and the rate a year earlier.

    `practices` counts the contributing practices, so a change in coverage can be distinguished from a real change
    in the rate.
    """
    network = Network.open(spark, input_dir)
    measures = network.study.measures
    sums = {name: f"sum({name})" for name in rates.count_columns(measures)}
    practice_count = f"count({measures[0].denominator})"
    totals = summarise(
        network.expected_counts(measures), ["week"], practices=practice_count, **sums
    )

    def pooled_rate_expr(start_offset: int, end_offset: int) -> str:
        window = within(["measure"], "week", start_offset, end_offset)
        return safe_divide(f"sum(numerator) {window}", f"sum(denominator) {window}")

    return rates.unpivot_measures(totals, measures).selectExpr(
        _YEAR_WEEK,
        "measure",
        "practices",
        "numerator",
        "denominator",
        f"{safe_divide('numerator', 'denominator')} AS rate",
        f"{pooled_rate_expr(-3, 0)} AS rate_4_weeks",
        f"{pooled_rate_expr(-52, -52)} AS rate_year_ago",
    )


def practice_outlier_runs(
    spark: SparkSession, input_dir: str, min_weeks: int = 4
) -> DataFrame:
    """Find runs of at least `min_weeks` in which the practice and network confidence intervals do not overlap.

    A single outlier week is usually due to chance, whereas a run merits investigation. `direction` is 'high' or
    'low', and `mean_gap` is the mean of the practice rate minus the network rate.
    """
    network = Network.open(spark, input_dir)
    study = network.study
    # Both scopes in one row generate too much code for one stage, so materialise the network counts first.
    counts = materialise(rates.with_network(network.expected_counts(study.measures)))
    published_counts = rates.prepare_for_publication(
        counts, network.inputs["practice_keys"]
    )
    published_rates = _with_both_rates(
        rates.unpivot_measures(
            published_counts,
            study.measures,
            study.standard_population,
            rates.BOTH_SCOPES,
        )
    )
    # Filter with explode, because predicate pushdown on a plain filter would recompute all the confidence bounds.
    direction = "CASE WHEN lci > network_uci THEN array('high') WHEN uci < network_lci THEN array('low') END"
    outliers = published_rates.selectExpr("*", f"explode({direction}) AS direction")
    runs = consecutive_runs(
        outliers,
        ["practice_id", "measure", "direction"],
        mean_gap="avg(rate - network_rate)",
    )
    return runs.where(f"weeks >= {min_weeks}").selectExpr(
        "practice_id",
        "measure",
        f"{year_week('first_week')} AS first_week",
        f"{year_week('last_week')} AS last_week",
        "weeks",
        "direction",
        "mean_gap",
    )


def practice_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all published practices by rate per week and measure, and add the exact quartiles.

    `place` 1 has the highest rate, and ties share a rank. `share_below` is the fraction of practices with a
    lower rate.
    """
    network = Network.open(spark, input_dir)
    study = network.study
    published_counts = rates.prepare_for_publication(
        network.expected_counts(study.measures), network.inputs["practice_keys"]
    )
    published_rates = rates.with_rate(
        rates.unpivot_measures(
            published_counts, study.measures, study.standard_population
        )
    )
    group_keys = ["year_week", "measure"]
    valid_rates = published_rates.where("denominator > 0").selectExpr(
        *group_keys, "practice_id", "rate"
    )
    numbered = number_rows(valid_rates, group_keys, ["rate", "practice_id"])
    ranks = summarise(
        numbered.withColumnRenamed("group_size", "practices"),
        [*group_keys, "practices", "rate"],
        place="practices - max(position) + 1",
        share_below="(min(position) - 1) / practices",
    )
    quartiles = summarise(
        numbered,
        group_keys,
        **{name: quantile("rate", q) for name, q in _QUARTILES.items()},
    )
    return (
        valid_rates.join(ranks, [*group_keys, "rate"])
        .join(as_lookup(quartiles), group_keys)
        .selectExpr(
            *group_keys,
            "practice_id",
            "rate",
            "practices",
            "place",
            "share_below",
            *_QUARTILES,
        )
    )


def ratio_deviations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the weekly standard deviation of patients' inhaler ratios, network-wide and excluding each practice.

    Both are sample standard deviations and determine the width of the published ratios' confidence intervals.
    A practice has no row for a week in which none of its patients has a ratio.
    """
    spans = (
        Network.open(spark, input_dir)
        .patient_spans(Topic.INHALERS)
        .where("relievers IS NOT NULL")
    )
    moments = {name: f"sum({expr})" for name, expr in RATIO_MOMENTS.items()}
    weekly = materialise(
        summarise(
            explode_weeks(spans), ["week", "practice_id"], practices="1", **moments
        )
    )
    return with_ratio_deviations(
        with_week_totals(weekly, ["practices", *RATIO_MOMENTS])
    ).selectExpr(
        _YEAR_WEEK,
        "practice_id",
        "ratio_patients AS patients",
        f"{leave_one_out_total('ratio_patients')} AS peer_patients",
        f"{leave_one_out_total('practices')} AS peer_practices",
        *DEVIATION_COLUMNS,
    )


def inhaler_ratio_lookback(
    spark: SparkSession, input_dir: str, lookback_weeks: int = 12
) -> DataFrame:
    """Compute each practice's reliever-to-preventer ratio, smoothed over the week and the preceding `lookback_weeks`.

    Few patients collect both inhaler types in a single week, so the longer window includes far more patients.
    `network_ratio` is the ratio across all other practices.
    """
    network = Network.open(
        spark, input_dir, StudyConfig(inhaler_lookback_weeks=lookback_weeks)
    )
    spans = network.patient_spans(Topic.INHALERS).where("relievers IS NOT NULL")
    value_exprs = {
        "patients": "1",
        "relievers": "relievers",
        "preventers": "preventers",
    }
    weekly = explode_weeks(
        materialise(
            running_totals(spans, ["practice_id"], value_exprs).where("patients > 0")
        )
    )
    return with_week_totals(weekly, ["relievers", "preventers"]).selectExpr(
        _YEAR_WEEK,
        "practice_id",
        *value_exprs,
        "relievers / preventers AS ratio",
        f"{safe_divide(leave_one_out_total('relievers'), leave_one_out_total('preventers'))} AS network_ratio",
    )


def case_mix_adjusted_exacerbations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare observed and expected exacerbation weeks per practice and year, adjusting for age, sex and smoking status.

    Each asthma patient-week adds the network rate for that week and stratum to `expected`. An `adjusted_ratio`
    above 1 means more exacerbation weeks than the case mix predicts.
    """
    strata = ["age_band", "sex", "smoking_status"]
    spans = (
        Network.open(spark, input_dir)
        .patient_spans(Topic.EXACERBATIONS, Topic.SMOKING)
        .where("prevalent")
    )
    value_exprs = {
        "patients": "1",
        "affected": f"int(exacerbation_class != {literal(NO_EXACERBATION)})",
    }
    counts = explode_weeks(
        materialise(
            running_totals(spans, ["practice_id", *strata], value_exprs).where(
                "patients > 0"
            )
        )
    )
    risks = as_lookup(
        summarise(counts, ["week", *strata], risk="sum(affected) / sum(patients)")
    )
    yearly = summarise(
        extend(counts.join(risks, ["week", *strata]), iso_year=iso_year("week")),
        ["practice_id", "iso_year"],
        patient_weeks="sum(patients)",
        observed="sum(affected)",
        expected="sum(patients * risk)",
    )
    return extend(yearly, adjusted_ratio=safe_divide("observed", "expected"))


def _with_both_rates(counts: DataFrame) -> DataFrame:
    return rates.with_rate(rates.with_rate(counts), rates.NETWORK)
