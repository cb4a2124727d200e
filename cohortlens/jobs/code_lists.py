"""Rebuild the stored code lists."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.constraints import Constraints, find_violations
from cohortlens.operators.frames import symmetric_difference, fingerprints
from cohortlens.operators.placement import materialise
from cohortlens.plans.terminology import clinical_rules, labelled_code_lists
from cohortlens.session import run_concurrently
from cohortlens.sources.inputs import Inputs
from cohortlens.sources.store import TableStore, Table

CODE_LISTS = Table(
    "code_lists",
    "code_list string, category string, code string, condition_id bigint, term string",
    key=("code_list", "category", "code"),
    partition_by=("code_list",),
)
RULE_SNAPSHOT = Table(
    "rule_snapshot",
    "condition_id bigint, category string, element string, concept_id bigint",
    key=("condition_id", "category", "element", "concept_id"),
)
CODE_LIST_FINDINGS = Table(
    "code_list_findings", "check_name string, record string, violations bigint"
)
# Codes added to or removed from the lists since the stored indicators were last synchronised with them.
CHANGED_CODES = Table("changed_codes", "code_list string, category string, code string")

LIST_NAMES = ("concept", "vendor", "product")

_CODE_LIST_CONSTRAINTS = Constraints(
    CODE_LISTS.key, required=["term"], widths={"term": 255}
)


def refresh_code_lists(inputs: Inputs, store: TableStore) -> None:
    """Overwrite the three code lists together, along with the rule snapshot and a validation report for curators.

    Missing and overlong terms are reported but kept, because the codes still match. The refresh is skipped if the
    fingerprints of the rules and terminology are unchanged.
    """
    terminology = {
        name: inputs[name] for name in ("code_rules", "concept_links", "concept_terms")
    }
    get_fingerprints = cache(partial(fingerprints, **terminology))
    if all(
        store.holds(table) and store.notes(table).get("basis") == get_fingerprints()
        for table in (RULE_SNAPSHOT, CODE_LISTS)
    ):
        return

    def save_rules() -> None:
        store.replace(
            RULE_SNAPSHOT,
            clinical_rules(inputs["code_rules"]).distinct(),
            basis=get_fingerprints(),
        )

    def save_lists(code_lists: DataFrame) -> None:
        if store.holds(CODE_LISTS):
            store.append(
                CHANGED_CODES,
                symmetric_difference(
                    code_lists.select(*CODE_LISTS.key), store.read(CODE_LISTS)
                ),
            )
        store.replace(
            CODE_LIST_FINDINGS, find_violations(code_lists, _CODE_LIST_CONSTRAINTS)
        )
        store.replace(CODE_LISTS, code_lists, basis=get_fingerprints())

    run_concurrently(
        store.spark,
        save_rules,
        lambda: save_lists(materialise(labelled_code_lists(**terminology))),
    )


def build_code_lists(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the study's concept, vendor and product code lists from the rule library and return them.

    Returns one row per `code_list`, `category` and `code`. A snapshot of the clinical rules is saved with the lists, so
    published metrics can be traced to the definitions in effect at the time.
    """
    store = TableStore(spark, store_dir)
    refresh_code_lists(Inputs.from_folder(spark, input_dir), store)
    return store.read(CODE_LISTS)
