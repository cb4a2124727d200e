"""Tests for loading sources from separate locations and publishing editions to fixed paths."""

import pyarrow.parquet as pq
import pytest

from cohortlens.jobs.editions import (
    EDITIONS,
    publish_dashboard_editions,
    set_standard_population,
)
from cohortlens.jobs.indicators import BULK_INDICATORS, read_indicators
from cohortlens.jobs.publication import replace_rates
from cohortlens.jobs.separate_sources import LOAD_LEDGER, load_from_locations
from cohortlens.operators.constraints import ConstraintError
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import SCHEMAS
from cohortlens.study import PREDNISOLONE, REVIEW, STANDARDISED_MEASURE
from tests.records import (
    make_arrow_table,
    episode,
    event,
    issue,
    make_base_network,
    registration,
    write_tables,
)
from tests.stopping import stopped_at


def write_location(source_dir, **tables):
    source_dir.mkdir()
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]).drop(["data_source"]),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def test_load_ledger_survives_failure_and_completed_source_is_skipped(
    spark, store, tmp_path
):
    network = Network.open(spark, write_tables(tmp_path / "input", make_base_network()))
    event_1, event_2, event_3 = (
        event(patient, "2019-02-01", REVIEW) for patient in (1, 2, 3)
    )
    unknown_practice_event = event(9, "2019-02-01", REVIEW, practice="Z")
    prescription = issue(1, "2019-02-01", PREDNISOLONE)
    locations = {
        "bulk_a": write_location(
            tmp_path / "a", clinical_events=[event_1, event_1, unknown_practice_event]
        ),
        "daily": write_location(
            tmp_path / "d",
            clinical_events=[event_1, event_2],
            prescriptions=[prescription],
        ),
    }
    with stopped_at(BULK_INDICATORS, finished=True):
        load_from_locations(network, locations, store, run=1, sources_per_step=1)
    load_from_locations(network, locations, store, run=1)
    locations |= {"bulk_a": str(tmp_path / "gone"), "bulk_b": str(tmp_path / "b")}
    with pytest.raises(FileNotFoundError):
        load_from_locations(network, locations, store, run=2)
    write_location(tmp_path / "b", clinical_events=[event_2, event_3])
    load_from_locations(network, locations, store, run=2)
    assert sorted(store.read(LOAD_LEDGER).collect()) == [
        (1, "bulk_a", 1, "loaded", 3, 0, 1, 1),
        (1, "bulk_b", 2, "absent", 0, 0, 0, 0),
        (1, "daily", 3, "loaded", 2, 1, 3, 2),
        (2, "bulk_a", 1, "skipped", 0, 0, 0, 0),
        (2, "bulk_b", 2, "loaded", 2, 0, 2, 1),
        (2, "daily", 3, "loaded", 2, 1, 3, 0),
    ]
    load_weeks = sorted(
        (row.patient_id, row.load_week) for row in read_indicators(store).collect()
    )
    assert load_weeks == [(1, 201908), (1, 201912), (2, 201912), (3, 201908)]


def test_second_edition_overwrites_first_using_its_own_weights_after_failure(
    spark, store, tmp_path
):
    tables = make_base_network(last_week=2)
    tables |= {
        "registrations": [registration(1), registration(2)],
        "episodes": [episode(1)],
    }
    args = (
        spark,
        write_tables(tmp_path / "input", tables),
        store.folder,
        str(tmp_path / "dashboard"),
        201901,
    )
    with stopped_at(EDITIONS, write=2, finished=False):
        publish_dashboard_editions(*args)
    measure_filter = f"scope = 'Practice' AND measure = '{STANDARDISED_MEASURE}'"
    summary_df = publish_dashboard_editions(*args)
    totals_df = summary_df.where(measure_filter).select(
        "edition", "year_week", "row_count", "value_total"
    )
    # Week 2 is expected from the start, so the first edition includes it with null values.
    expected = [
        (1, 201901, 1, 0.31),
        (1, 201902, 1, None),
        (2, 201901, 1, 0.3),
        (2, 201902, 1, 0.3),
    ]
    assert sorted(totals_df.collect()) == expected
    assert [
        len(pq.read_table(tmp_path / "dashboard" / name))
        for name in ("rates", "ratios")
    ] == [2 * 2 * 21, 2 * 2]


def test_standard_population_requires_weight_for_every_age_band(spark, store, tmp_path):
    set_standard_population(store, {"00to04": 0.5, "adults": 0.5})
    with pytest.raises(ConstraintError, match="needs a weight"):
        replace_rates(
            Network.open(spark, write_tables(tmp_path / "input", make_base_network())),
            store,
        )
