"""Test the shuffle cost of building an amendment's change log."""

from datetime import date, timedelta

from cohortlens.jobs.amendments import Amendment
from cohortlens.jobs.indicators import load_deliveries, read_indicators
from cohortlens.plans.network import Network
from cohortlens.study import ATTACK, CLINICAL_CATEGORIES
from tests.reading import shuffled
from tests.records import event, make_base_network, write_tables


def test_shuffles_only_changed_counts(spark, store, tmp_path):
    event_dates = [
        str(date(2019, 1, 1) + timedelta(weeks=offset)) for offset in range(5)
    ]
    events = [
        event(patient, event_date, category)
        for patient in (1, 2)
        for event_date in event_dates
        for category in CLINICAL_CATEGORIES
    ]
    network = Network.open(
        spark,
        write_tables(
            tmp_path / "input", make_base_network() | {"clinical_events": events}
        ),
    )
    load_deliveries(network, store)
    single_row_filter = f"patient_id = 1 AND category = '{ATTACK}' AND indicator_date = DATE '2019-01-08'"
    changes_df = Amendment(
        network, store, withdrawn=read_indicators(store).where(single_row_filter)
    ).changes()
    assert changes_df.select(
        "year_week", "item", "old_value", "new_value"
    ).collect() == [(201902, ATTACK, 2, 1)]
    assert shuffled(changes_df) < 5
