"""Migrate a populated store to a new release of the code rules."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.amendments import (
    Amendment,
    define_change_log,
    log_changes,
    read_net_changes,
)
from cohortlens.jobs.code_lists import CHANGED_CODES, CODE_LISTS, refresh_code_lists
from cohortlens.jobs.indicators import (
    has_indicators,
    indicators_with_keys,
    exclude_existing_indicators,
)
from cohortlens.jobs.origins import with_all_origins
from cohortlens.jobs.withheld import (
    exclude_withheld_registrations,
    exclude_withheld_facts,
)
from cohortlens.operators.frames import empty_dataframe, union
from cohortlens.operators.placement import as_lookup, materialise
from cohortlens.plans.indicators import INDICATOR_KEY, deduplicate_by_source_priority
from cohortlens.plans.network import Network
from cohortlens.sources.store import TableStore

RELEASE_LOG = define_change_log("release_log")


def count_applied_releases(store: TableStore) -> int:
    """Return the number of code-list releases applied to the store's indicators."""
    return store.notes(CHANGED_CODES).get("releases", 0)


def migrate_to_release(
    network: Network, store: TableStore, code_rules: DataFrame
) -> None:
    """Rebuild the stored code lists from `code_rules`, and update the indicators and weeks to match.

    Only the keys of facts with an added or removed code are re-evaluated, even if a weekly refresh has already picked up
    the new lists. Each such key is added if the new lists produce it from any source, and withdrawn otherwise.
    A key that remains valid keeps its stored row. Deleted facts and opted-out patients remain excluded.

    Changes are logged under the release number. Reapplying a release is a no-op.
    """
    if has_indicators(store) and not store.holds(CODE_LISTS):
        raise ValueError(
            "The store lacks the code lists behind its indicators. Build those of the old release first."
        )
    refresh_code_lists(network.inputs.replacing(code_rules=code_rules), store)
    changed_codes = store.read(CHANGED_CODES).distinct()
    release = count_applied_releases(store) + 1
    if changed_codes.isEmpty():
        return
    if has_indicators(store):
        amendment = _build_release_amendment(
            with_all_origins(network, store), store, changed_codes
        )
        log_changes(store, RELEASE_LOG, amendment, release)
        amendment.apply()
    store.replace(
        CHANGED_CODES,
        empty_dataframe(store.spark, CHANGED_CODES.schema),
        releases=release,
    )


def apply_code_release(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate the store to the input code rules, and return the counts changed by its latest release.

    Indicators produced only by the new rules are added, those produced only by the old rules are withdrawn, and the
    affected practice-weeks are restated.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    migrate_to_release(network, store, network.inputs["code_rules"])
    return read_net_changes(store, RELEASE_LOG, count_applied_releases(store))


def _build_release_amendment(
    network: Network, store: TableStore, changed_codes: DataFrame
) -> Amendment:
    network.prepare("sources", "coverage")
    join_keys = list(INDICATOR_KEY)
    updated_network = network.listing(store.read(CODE_LISTS))
    affected_keys = as_lookup(_find_affected_keys(network, store, changed_codes))
    facts = exclude_withheld_facts(
        updated_network.tagged_facts().join(affected_keys, join_keys, "left_semi"),
        store,
    )
    derived_df = materialise(deduplicate_by_source_priority(facts, network.sources))
    existing_df = materialise(indicators_with_keys(store, affected_keys))
    added = derived_df.join(existing_df, join_keys, "left_anti")
    withdrawn = existing_df.join(derived_df, join_keys, "left_anti")
    return Amendment(
        exclude_withheld_registrations(updated_network, store), store, added, withdrawn
    )


def _find_affected_keys(
    network: Network, store: TableStore, changed_codes: DataFrame
) -> DataFrame:
    """Return the indicator keys of facts with a removed code, plus any unstored keys of facts with an added code.

    An added code does not affect a key that is already stored. This is the common case, because a prescription has
    two codes for the same drug.
    """
    code_lists = store.read(CODE_LISTS)
    added_codes, removed_codes = (
        changed_codes.join(code_lists, list(CODE_LISTS.key), how)
        for how in ("left_semi", "left_anti")
    )
    added_code_facts, removed_code_facts = (
        network.listing(codes).tagged_facts() for codes in (added_codes, removed_codes)
    )
    missing_keys = exclude_existing_indicators(
        exclude_withheld_facts(added_code_facts, store).select(*INDICATOR_KEY), store
    )
    return union([missing_keys, removed_code_facts.select(*INDICATOR_KEY)]).distinct()
