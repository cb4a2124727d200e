"""Tests for finding residual withheld rows in a store's superseded directories."""

from cohortlens.jobs.indicators import BULK_INDICATORS, load_deliveries
from cohortlens.jobs.retractions import (
    build_deletion_notices,
    find_residual_withheld_rows,
)
from cohortlens.jobs.withheld import DELETED_FACTS, DEPARTED, OPTED_OUT
from cohortlens.plans.network import Network
from cohortlens.study import ATTACK
from tests.reading import unreadable
from tests.records import (
    event,
    make_dataframe,
    notice_for,
    make_base_network,
    write_tables,
)


def test_superseded_rows_are_counted_once_without_rescan_per_withholding_reason(
    spark, store, tmp_path
):
    events = [
        event(patient, "2019-01-08", ATTACK, practice=practice)
        for practice in "AB"
        for patient in range(5)
    ]
    tables = {
        "clinical_events": events,
        "fact_deletions": [notice_for(row) for row in events if row[2] < 3],
    }
    network = Network.open(
        spark, write_tables(tmp_path / "input", make_base_network("AB") | tables)
    )
    load_deliveries(network, store)
    store.rewrite(
        BULK_INDICATORS,
        store.read(BULK_INDICATORS).where("practice_id = 'A' AND patient_id > 1"),
        [201901],
    )
    store.replace(DEPARTED, make_dataframe(spark, [("B",)], DEPARTED.schema))
    store.replace(
        OPTED_OUT, make_dataframe(spark, [("A", 0), ("B", 0)], OPTED_OUT.schema)
    )
    store.append(
        DELETED_FACTS, build_deletion_notices(network.inputs["fact_deletions"])
    )
    residual_df = find_residual_withheld_rows(store)
    with unreadable(*store.superseded(BULK_INDICATORS)):
        assert [row.withheld_rows for row in residual_df.collect()] == [7]
