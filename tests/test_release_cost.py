"""Tests for which indicator keys are looked up when applying a code release."""

from cohortlens.jobs import releases
from cohortlens.jobs.code_lists import build_code_lists
from cohortlens.jobs.indicators import (
    indicators_with_keys,
    load_deliveries,
    read_indicators,
)
from cohortlens.plans.network import Network
from cohortlens.study import PREVENTER
from tests.records import issue, make_base_network, write_tables


def test_added_code_skips_lookup_of_existing_keys(spark, store, tmp_path, monkeypatch):
    routes = [(1, "product"), (1, "vendor"), (2, "vendor")]
    tables = make_base_network() | {
        "prescriptions": [
            issue(patient, "2019-01-08", PREVENTER, route=route)
            for patient, route in routes
        ]
    }
    old_rules = [rule for rule in tables["code_rules"] if rule[2] != "vendor"]
    old_dir = write_tables(tmp_path / "old", tables | {"code_rules": old_rules})
    build_code_lists(spark, old_dir, store.folder)
    load_deliveries(Network.open(spark, old_dir), store)
    looked_up_patients = []

    def lookup_spy(store, keys_df):
        looked_up_patients.extend(key.patient_id for key in keys_df.collect())
        return indicators_with_keys(store, keys_df)

    monkeypatch.setattr(releases, "indicators_with_keys", lookup_spy)
    changes_df = releases.apply_code_release(
        spark, write_tables(tmp_path / "new", tables), store.folder
    )
    assert looked_up_patients == [2]
    assert [
        (row.item, row.old_value, row.new_value) for row in changes_df.collect()
    ] == [(PREVENTER, 1, 2)]
    assert sorted(row.patient_id for row in read_indicators(store).collect()) == [1, 2]
