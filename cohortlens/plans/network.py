"""Connect a practice network's input tables to the study pipeline stages."""

from collections.abc import Callable, Collection, Sequence
from enum import Enum, auto
from functools import cached_property, partial
from operator import getitem
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import literal, is_in
from cohortlens.operators.frames import union
from cohortlens.operators.placement import as_lookup
from cohortlens.plans import facts, rates, terminology, timeline
from cohortlens.plans.exacerbations import EXACERBATION_CATEGORIES
from cohortlens.plans.indicators import load_order, patient_days
from cohortlens.plans.practice_weeks import (
    PATIENT_COUNTS,
    RATIO_MOMENTS,
    max_practice_size,
    patient_counts,
    practice_counts,
    finalise_weekly_counts,
)
from cohortlens.plans.reach import relevant_date_range
from cohortlens.plans.reporting import get_reported_weeks
from cohortlens.session import run_concurrently
from cohortlens.sources.inputs import SCHEMAS, Inputs
from cohortlens.study import (
    CARE,
    CATEGORIES,
    CLINICAL_CATEGORIES,
    DRUG_CATEGORIES,
    INHALERS,
    Measure,
    StudyConfig,
)


class Topic(Enum):
    """Optional groups of state columns for patient spans, in addition to registration. See the histories in `timeline`."""

    ASTHMA = auto()
    EXACERBATIONS = auto()
    CARE = auto()
    INHALERS = auto()
    ILLNESS = auto()
    SMOKING = auto()
    VACCINATION = auto()


MEASURED_TOPICS = tuple(topic for topic in Topic if topic is not Topic.ILLNESS)
_ASTHMA_ONLY = {Topic.EXACERBATIONS, Topic.CARE, Topic.INHALERS}
_TOPIC_CATEGORIES = {
    Topic.EXACERBATIONS: EXACERBATION_CATEGORIES,
    Topic.CARE: CARE,
    Topic.INHALERS: INHALERS,
    Topic.ILLNESS: tuple(timeline.ILLNESS_COLUMNS),
}
_COUNTED_COLUMNS = {
    Topic.ASTHMA: {"prevalent", "incident"},
    Topic.EXACERBATIONS: {"exacerbation_class"},
    Topic.CARE: {"plan_given", "plan_declined", "reviewed"},
    Topic.SMOKING: {"smoking_status"},
    Topic.VACCINATION: {"vaccinated"},
}

# The input tables that each cached `Network` lookup depends on.
_LOOKUP_TABLES = {
    "weeks": {"practice_usage", "data_sources"},
    "sources": {"practice_usage", "data_sources"},
    "coverage": {"practice_usage", "data_sources"},
    "concept_codes": {"code_rules", "concept_links"},
    "drug_codes": {"code_rules", "concept_links"},
    "max_patients": {"registrations"},
}


class _TaggingSpec(NamedTuple):
    """The `Network` lookup and tagging function used to assign categories to a fact table."""

    table: str
    categories: Sequence[str]
    lookup: str
    tag: Callable[[DataFrame, DataFrame, DataFrame, StudyConfig], DataFrame]


_TAGGING_SPECS = (
    _TaggingSpec(
        "clinical_events", CLINICAL_CATEGORIES, "concept_codes", facts.tag_events
    ),
    _TaggingSpec(
        "prescriptions", DRUG_CATEGORIES, "drug_codes", facts.tag_prescriptions
    ),
)


def categories_for(topics: Collection[Topic]) -> list[str]:
    """Return the indicator categories required by the given topics."""
    return [
        name
        for name in CATEGORIES
        if any(name in _TOPIC_CATEGORIES.get(topic, ()) for topic in topics)
    ]


class Network:
    """Entry point for building query plans over a practice network's records for one study.

    Lookups are cached on first use and shared by all plans built from this instance. Only the tables that
    a plan needs are read. Pass `code_lists` to use stored lists instead of expanding the code rules.
    """

    def __init__(
        self,
        inputs: Inputs,
        study: StudyConfig | None = None,
        code_lists: DataFrame | None = None,
    ):
        self.inputs = inputs
        self.spark = inputs.spark
        self.study = study or StudyConfig()
        self.code_lists = code_lists

    @classmethod
    def open(
        cls, spark: SparkSession, input_dir: str, study: StudyConfig | None = None
    ) -> "Network":
        """Create a network from the Parquet tables in `input_dir`."""
        return cls(Inputs.from_folder(spark, input_dir), study)

    def reading(
        self, inputs: Inputs, changed_tables: Collection[str] = tuple(SCHEMAS)
    ) -> "Network":
        """Return a copy with new inputs, reusing cached lookups that do not depend on `changed_tables`."""
        network = Network(inputs, self.study, self.code_lists)
        reusable_lookups = (
            name
            for name, tables in _LOOKUP_TABLES.items()
            if name in vars(self) and tables.isdisjoint(changed_tables)
        )
        vars(network).update({name: vars(self)[name] for name in reusable_lookups})
        return network

    def replacing(self, **tables: DataFrame) -> "Network":
        """Return a copy with the named input tables replaced."""
        return self.reading(self.inputs.replacing(**tables), tables)

    def listing(self, code_lists: DataFrame) -> "Network":
        """Return a copy that uses the given code lists."""
        network = self.reading(self.inputs, ["code_rules"])
        network.code_lists = code_lists
        return network

    @cached_property
    def weeks(self) -> range:
        """The reported weeks."""
        return get_reported_weeks(
            self.inputs["practice_usage"], self.inputs["data_sources"], self.study
        )

    @cached_property
    def sources(self) -> DataFrame:
        """Lookup table of catalogued sources, ranked by load order."""
        return as_lookup(load_order(self.inputs["data_sources"], self.weeks))

    @cached_property
    def coverage(self) -> DataFrame:
        """Lookup table of the practices covered by each catalogued source."""
        return as_lookup(
            facts.source_practices(
                self.inputs["practice_usage"], self.inputs["data_sources"]
            )
        )

    @cached_property
    def concept_codes(self) -> DataFrame:
        """Lookup table of clinical codes."""
        if self.code_lists is None:
            return as_lookup(
                terminology.concept_codes(
                    self.inputs["code_rules"], self.inputs["concept_links"]
                )
            )
        stored_codes = self.code_lists.where("code_list = 'concept'")
        return as_lookup(
            stored_codes.selectExpr("category", "bigint(code) AS concept_id")
        )

    @cached_property
    def drug_codes(self) -> DataFrame:
        """Lookup table of vendor and product codes."""
        if self.code_lists is None:
            codes = terminology.drug_codes(
                self.inputs["code_rules"], self.inputs["concept_links"]
            )
        else:
            codes = self.code_lists.where("code_list != 'concept'")
        return as_lookup(codes.selectExpr("code_list", "category", "code"))

    @cached_property
    def max_patients(self) -> int:
        """Upper bound on the patient count of any practice."""
        return max_practice_size(self.inputs["registrations"])

    def prepare(self, *lookups: str) -> None:
        """Compute the named lookups concurrently, since each is too small to saturate the cluster."""
        run_concurrently(
            self.spark,
            *(
                partial(getattr, self, name)
                for name in lookups
                if name not in vars(self)
            ),
        )

    def tagged_facts(
        self, categories: Sequence[str] = CATEGORIES, feeds: Inputs | None = None
    ) -> DataFrame:
        """Return valid facts in the given categories, with one row per delivered record, route and category.

        `feeds` overrides the source of the two fact tables, for example with streaming DataFrames.
        """
        feeds = feeds or self.inputs
        required_specs = [
            spec for spec in _TAGGING_SPECS if set(spec.categories) & set(categories)
        ]
        run_concurrently(
            self.spark,
            partial(
                self.prepare,
                "weeks",
                "coverage",
                *(spec.lookup for spec in required_specs),
            ),
            *(partial(getitem, feeds, spec.table) for spec in required_specs),
        )
        category_filter = is_in("category", categories)
        return union(
            spec.tag(
                feeds[spec.table],
                getattr(self, spec.lookup).where(category_filter),
                self.coverage,
                self.study,
            )
            for spec in required_specs
        )

    def patient_days(self, *categories: str) -> DataFrame:
        """Return the patient-days that have any of the given categories."""
        return patient_days(self.tagged_facts(categories))

    def patient_spans(
        self,
        *topics: Topic,
        weeks: range | None = None,
        indicators: DataFrame | None = None,
    ) -> DataFrame:
        """Return spans of constant state for registered patients, with the columns of the given topics.

        `weeks` defaults to all reported weeks, and `indicators` to those derived from all facts.
        """
        required_topics = (
            {*topics, Topic.ASTHMA} if _ASTHMA_ONLY & set(topics) else set(topics)
        )
        categories = categories_for(required_topics)
        if categories and indicators is None:
            indicators = self.tagged_facts(categories)
        weeks = self.weeks if weeks is None else weeks
        days = (
            patient_days(self._in_reach(indicators, categories, weeks))
            if categories
            else None
        )
        inputs, study = self.inputs, self.study
        history_builders = {
            Topic.ASTHMA: lambda: timeline.asthma_history(
                inputs["episodes"], weeks, study
            ),
            Topic.EXACERBATIONS: lambda: timeline.exacerbation_history(days, study),
            Topic.CARE: lambda: timeline.care_history(days),
            Topic.INHALERS: lambda: timeline.inhaler_history(days, study),
            Topic.ILLNESS: lambda: timeline.illness_history(days),
            Topic.SMOKING: lambda: timeline.smoking_status_history(
                inputs["smoking_events"], study
            ),
            Topic.VACCINATION: lambda: timeline.vaccination_history(
                inputs["vaccinations"]
            ),
        }
        return timeline.patient_spans(
            timeline.registration_history(inputs["registrations"], weeks, study),
            [
                build_history()
                for topic, build_history in history_builders.items()
                if topic in required_topics
            ],
            weeks,
        )

    def latest_patients(self, *topics: Topic) -> DataFrame:
        """Return one row per patient registered in the latest reported week, with the columns of the given topics."""
        categories = categories_for(topics)
        indicators = self.tagged_facts(categories) if categories else None
        return self.patient_spans(*topics, weeks=self.weeks[-1:], indicators=indicators)

    def practice_counts(
        self, indicators: DataFrame | None = None, weeks: range | None = None
    ) -> DataFrame:
        """Compute counts and moments per practice and week. See `patient_spans` for the arguments."""
        build_spans = partial(
            self.patient_spans, *MEASURED_TOPICS, weeks=weeks, indicators=indicators
        )
        spans, max_patients = run_concurrently(
            self.spark, build_spans, lambda: self.max_patients
        )
        return practice_counts(spans, max_patients)

    def practice_weeks(
        self, indicators: DataFrame | None = None, weeks: range | None = None
    ) -> DataFrame:
        """Compute all measures per practice and week. See `patient_spans` for the arguments."""
        return finalise_weekly_counts(self.practice_counts(indicators, weeks)).drop(
            *RATIO_MOMENTS
        )

    def inhaler_weeks(
        self, indicators: DataFrame | None = None, weeks: range | None = None
    ) -> DataFrame:
        """Compute only the inhaler measures of `practice_weeks`, which need no smoking or vaccination records."""
        build_spans = partial(
            self.patient_spans, Topic.INHALERS, weeks=weeks, indicators=indicators
        )
        spans, max_patients = run_concurrently(
            self.spark, build_spans, lambda: self.max_patients
        )
        return finalise_weekly_counts(
            practice_counts(spans, max_patients, names=())
        ).drop(*RATIO_MOMENTS)

    def weekly_counts(self, count_names: Sequence[str]) -> DataFrame:
        """Compute the named patient counts per `week` and practice, using only the topics they depend on."""
        required_columns = {
            column for name in count_names for column in PATIENT_COUNTS[name]
        }
        topics = [
            topic
            for topic, topic_columns in _COUNTED_COLUMNS.items()
            if topic_columns & required_columns
        ]
        spans, max_patients = run_concurrently(
            self.spark, partial(self.patient_spans, *topics), lambda: self.max_patients
        )
        return patient_counts(spans, count_names, max_patients)

    def expected_counts(self, measures: Sequence[Measure]) -> DataFrame:
        """Return the measures' counts for every fully covered practice-week, with nulls for missing counts."""
        weekly_counts = self.weekly_counts(rates.count_columns(measures))
        return rates.expected_counts(
            weekly_counts, self.inputs["practice_usage"], measures, self.study
        )

    def _in_reach(
        self, indicators: DataFrame, categories: Sequence[str], weeks: range
    ) -> DataFrame:
        """Filter to indicators that can affect `weeks`, so that a weekly run skips most of the history."""
        min_date, max_date = relevant_date_range(weeks, self.study)
        has_unbounded_lookback = is_in(
            "category", [name for name in categories if name in CARE]
        )
        return indicators.where(
            f"{is_in('category', categories)} AND indicator_date <= {literal(max_date)} "
            f"AND (indicator_date >= {literal(min_date)} OR {has_unbounded_lookback})"
        )
