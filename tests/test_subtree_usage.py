"""Tests that the patient rollup over the concept hierarchy runs in tasks of bounded size."""

import pytest

from cohortlens.operators.placement import BROADCAST_SETTING
from cohortlens.reports import terminology
from cohortlens.session import temporary_settings
from cohortlens.study import ATTACK
from tests.comparing import assert_same_rows, run_reference_sql
from tests.records import with_concept, event, make_base_network, write_tables


@pytest.mark.parametrize("allowance", ["0", "1000000"])
def test_partition_count_scales_with_patient_ancestor_pairs(
    spark, tmp_path, monkeypatch, capsys, allowance
):
    diamond_edges = [(4, 2, "is_a"), (4, 3, "is_a"), (2, 1, "is_a"), (3, 1, "is_a")]
    events = [
        with_concept(event(patient_id, "2019-01-08", ATTACK), code)
        for patient_id in range(7)
        for code in (4, 4, 2, 9, None)
    ]
    folder = write_tables(
        tmp_path,
        make_base_network()
        | {"concept_links": diamond_edges, "clinical_events": events},
    )
    monkeypatch.setattr(terminology, "PAIRS_PER_TASK", 10)
    with temporary_settings(spark, {BROADCAST_SETTING: allowance}):
        usage_df = terminology.concept_subtree_usage(spark, folder)
    usage_df.explain()
    assert ", 7), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(usage_df, run_reference_sql("concept_subtree_usage", folder))
