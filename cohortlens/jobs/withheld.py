"""Exclude opted-out patients, departed practices and deleted facts from later loads and weekly builds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions.expressions import literal
from cohortlens.operators.placement import as_lookup
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import FEEDS, PATIENT_KEY
from cohortlens.sources.store import TableStore, Table

PATIENT_DAY = (*PATIENT_KEY, "indicator_date")
CODE_COLUMNS = tuple(name for feed in FEEDS for name in feed.code_columns)

OPTED_OUT = Table(
    "withheld/patients", "practice_id string, patient_id bigint", PATIENT_KEY
)
DEPARTED = Table("withheld/practices", "practice_id string", ("practice_id",))
# Deletions are stored by code rather than by category, so they still apply when the code lists change.
DELETED_FACTS = Table(
    "withheld/facts",
    """practice_id string, patient_id bigint, indicator_date date, concept_id bigint, vendor_code string,
    product_code string, deleted_date date""",
)


def exclude_withheld_facts(
    tagged_facts: DataFrame, store: TableStore, min_extract_date: date | None = None
) -> DataFrame:
    """Filter out deleted facts and facts of withheld patients. Pass `min_extract_date` to skip older deletion notices."""
    tagged_facts = exclude_withheld_patients(tagged_facts, store)
    return (
        exclude_deleted_facts(
            tagged_facts, read_deletion_notices_since(store, min_extract_date)
        )
        if store.holds(DELETED_FACTS)
        else tagged_facts
    )


def read_deletion_notices_since(
    store: TableStore, min_extract_date: date | None
) -> DataFrame:
    """Read the deletion notices that can match facts extracted on or after `min_extract_date`, or all if it is None."""
    notices = store.read(DELETED_FACTS)
    return (
        notices
        if min_extract_date is None
        else notices.where(f"deleted_date >= {literal(min_extract_date)}")
    )


def exclude_deleted_facts(tagged_facts: DataFrame, notices: DataFrame) -> DataFrame:
    """The tagged facts that no row of `DELETED_FACTS` names. A copy extracted after its deletion was entered again."""
    join_conditions = [
        *(f"fact.{name} = notice.{name}" for name in PATIENT_DAY),
        *(
            f"{f'fact.{name}' if name in tagged_facts.columns else 'NULL'} <=> notice.{name}"
            for name in CODE_COLUMNS
        ),
        "extract_date <= deleted_date",
    ]
    return tagged_facts.alias("fact").join(
        as_lookup(notices).alias("notice"),
        expr(" AND ".join(join_conditions)),
        "left_anti",
    )


def exclude_withheld_patients(df: DataFrame, store: TableStore) -> DataFrame:
    """Filter out rows for the opted-out patients and departed practices recorded in the store."""
    df = exclude_departed_practices(df, store)
    return exclude_patients(df, store.read(OPTED_OUT)) if store.holds(OPTED_OUT) else df


def exclude_departed_practices(df: DataFrame, store: TableStore) -> DataFrame:
    """Filter out rows for the departed practices recorded in the store."""
    return exclude_practices(df, store.read(DEPARTED)) if store.holds(DEPARTED) else df


def exclude_practices(df: DataFrame, practices: DataFrame) -> DataFrame:
    """Filter out rows for the given practices."""
    return df.join(as_lookup(practices), "practice_id", "left_anti").select(*df.columns)


def exclude_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter out rows for the given patients."""
    return df.join(as_lookup(patients), list(PATIENT_KEY), "left_anti")


def exclude_withheld_registrations(network: Network, store: TableStore) -> Network:
    """Return the network without registrations for opted-out patients or departed practices, so neither is counted."""
    if not (store.holds(OPTED_OUT) or store.holds(DEPARTED)):
        return network
    return network.replacing(
        registrations=exclude_withheld_patients(network.inputs["registrations"], store)
    )
