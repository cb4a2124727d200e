"""Publish rates and ratios from the stored practice-week table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import is_in
from cohortlens.jobs.practice_weeks import (
    WEEK_SCHEMA,
    read_practice_weeks,
    get_or_build_inhaler_weeks,
    ensure_all_weeks_built,
)
from cohortlens.jobs.withheld import exclude_departed_practices
from cohortlens.operators.constraints import ConstraintError, require_key
from cohortlens.plans import rates
from cohortlens.plans.network import Network
from cohortlens.plans.practice_weeks import COUNT_COLUMNS
from cohortlens.plans.ratios import inhaler_ratios
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import (
    AGE_BAND_MEASURES,
    ADDITIONAL_MEASURES,
    STANDARDISED_MEASURE,
    Measure,
)

_COMMON_SCHEMA = f"{WEEK_SCHEMA}, date_range string, practice_id string, scope string, practice_key string"
RATES = Table(
    "rates",
    f"{_COMMON_SCHEMA}, measure string, numerator bigint, denominator bigint, rate double, lci double, uci double",
    merge_on=("measure",),
)
RATIOS = Table(
    "ratios",
    f"{_COMMON_SCHEMA}, relievers bigint, preventers bigint, ratio_sd double, ratio double, lci double, uci double",
    key=("year_week", "practice_id", "scope"),
)
STANDARD_POPULATION = Table(
    "standard_population", "age_band string, weight double", key=("age_band",)
)


def standard_population(network: Network, store: TableStore) -> Mapping[str, float]:
    """Return the age-band weights from the stored table, falling back to the study's weights."""
    if not store.holds(STANDARD_POPULATION):
        return network.study.standard_population
    weights = dict(store.read(STANDARD_POPULATION).take(len(AGE_BAND_MEASURES) + 1))
    if weights.keys() != AGE_BAND_MEASURES.keys() or not all(
        w is not None and w >= 0 for w in weights.values()
    ):
        raise ConstraintError(
            f"Each of the age bands {list(AGE_BAND_MEASURES)} needs a weight: {weights}"
        )
    return {band: weights[band] for band in AGE_BAND_MEASURES}


def replace_rates(network: Network, store: TableStore) -> None:
    """Overwrite the rates table with the study's crude measures and its age-standardised measure."""
    store.replace(
        RATES,
        _build_validated_rates(
            network, store, network.study.measures, standard_population(network, store)
        ),
    )


def replace_ratios(
    network: Network, store: TableStore, weekly: DataFrame | None = None
) -> None:
    """Overwrite the ratios table with ratios computed from `weekly`, which defaults to the stored measures."""
    weekly = read_practice_weeks(store) if weekly is None else weekly
    store.replace(
        RATIOS,
        inhaler_ratios(
            weekly,
            _get_active_practice_usage(network, store),
            network.inputs["practice_keys"],
        ),
    )


def merge_measures(
    network: Network, store: TableStore, measures: Sequence[Measure]
) -> None:
    """Upsert the full history of the given measures without rewriting the others.

    Also add them to `Study.measures`, or the next full publication will drop them.
    """
    store.merge(RATES, _build_validated_rates(network, store, measures, {}))


def publish_rates(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish weekly rates for each practice and for the rest of the network, with 95% Wilson intervals.

    Missing weeks are built first.
    """
    network, store = ensure_all_weeks_built(spark, input_dir, store_dir)
    replace_rates(network, store)
    return store.read(RATES)


def publish_ratios(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the weekly reliever-to-preventer ratio for each practice and for the rest of the network.

    Inhaler measures for missing weeks are built first.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    replace_ratios(network, store, get_or_build_inhaler_weeks(network, store))
    return store.read(RATIOS)


def add_published_measures(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    measures: Sequence[Measure] = ADDITIONAL_MEASURES,
) -> DataFrame:
    """Upsert additional measures into the published rates and return their rows.

    The standard measures are published first if the store has no rates yet.
    """
    network, store = ensure_all_weeks_built(spark, input_dir, store_dir)
    if not store.holds(RATES):
        replace_rates(network, store)
    merge_measures(network, store, measures)
    return store.read(RATES).where(
        is_in("measure", [measure.name for measure in measures])
    )


def _build_validated_rates(
    network: Network,
    store: TableStore,
    measures: Sequence[Measure],
    weights: Mapping[str, float],
) -> DataFrame:
    """Build the rates to publish, validating that their key is unique and non-null.

    Each practice-week produces one row per measure and scope, so validating the practice-week keys and the
    measure names is sufficient and avoids shuffling the much larger unpivoted table.
    """
    _validate_measures(measures)
    required_measures = [*measures, *(AGE_BAND_MEASURES[band] for band in weights)]
    counts = rates.expected_counts(
        read_practice_weeks(store),
        _get_active_practice_usage(network, store),
        required_measures,
        network.study,
    )
    wide_df = rates.prepare_for_publication(
        rates.with_network(counts), network.inputs["practice_keys"]
    )
    require_key(wide_df, ["year_week", "practice_id"], RATES.name)
    return rates.with_rate(
        rates.unpivot_measures(rates.unpivot_scopes(wide_df), measures, weights)
    )


def _get_active_practice_usage(network: Network, store: TableStore) -> DataFrame:
    return exclude_departed_practices(network.inputs["practice_usage"], store)


def _validate_measures(measures: Sequence[Measure]) -> None:
    names = [STANDARDISED_MEASURE, *(measure.name for measure in measures)]
    if not all(names) or len(set(names)) < len(names):
        raise ConstraintError(f"Every measure needs a name of its own: {names}")
    unknown_columns = set(rates.count_columns(measures)) - set(COUNT_COLUMNS)
    if unknown_columns:
        raise ValueError(
            f"The practice-week table has no count named {', '.join(sorted(unknown_columns))}"
        )
