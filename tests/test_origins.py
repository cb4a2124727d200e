"""Tests that corrections apply to facts loaded from streams or per-source locations, which are in no input table."""

from pathlib import Path
from shutil import copytree, ignore_patterns

import pytest

from cohortlens.jobs.code_lists import build_code_lists
from cohortlens.jobs.indicators import read_indicators
from cohortlens.jobs.origins import (
    ORIGINS,
    Origin,
    forget_origin,
    read_origins,
    record_origins,
    with_all_origins,
)
from cohortlens.jobs.practice_weeks import refresh_missing_weeks
from cohortlens.jobs.releases import apply_code_release
from cohortlens.jobs.retractions import apply_retractions, indicator_retractions
from cohortlens.jobs.separate_sources import load_from_locations
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import FEEDS
from cohortlens.sources.store import TableStore
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.loading import start_differential_load
from cohortlens.streaming.running import await_queries
from cohortlens.study import ATTACK
from tests.reading import add_file
from tests.records import (
    with_concept,
    day,
    episode,
    event,
    notice_for,
    make_base_network,
    registration,
    write_tables,
)

SECOND_CODE, FUTURE_CODE = 71, 72


def attack(patient, **overrides):
    return event(
        patient,
        "2019-01-01",
        ATTACK,
        **{"source": "daily", "extract": "2019-01-02", **overrides},
    )


def patients(store):
    return sorted(row.patient_id for row in read_indicators(store).collect())


def make_network_tables(second_code):
    tables = make_base_network(last_week=2) | {
        "episodes": list(map(episode, range(1, 9)))
    }
    tables["code_rules"].append((1, ATTACK, "self", second_code, None, None))
    return tables | {"registrations": list(map(registration, range(1, 9)))}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load patients 1 and 2 from a source location, and 2 to 5 from a stream that also lists patient 5's practice.

    The streaming load skips patient 6 (code not in any code list) and patient 7 (row tagged with a bulk source).
    """
    root = tmp_path_factory.mktemp("origins")
    input_dir = write_tables(root / "input", make_network_tables(SECOND_CODE))
    store = TableStore(spark, str(root / "store"))
    empty_dir = write_tables(root / "nothing", {})
    bulk_dir = write_tables(
        root / "it's bulk", {"clinical_events": [attack(1), attack(2)]}
    )
    stream_events = [
        with_concept(attack(2), SECOND_CODE),
        with_concept(attack(3), SECOND_CODE),
        attack(4, extract="2019-01-09"),
    ]
    stream_events += [
        attack(5, practice="B"),
        with_concept(attack(6), FUTURE_CODE),
        attack(7, source="bulk_b"),
    ]
    stream_tables = {
        "clinical_events": stream_events,
        "practice_usage": [("daily", "B", 2019, 1, False)],
    }
    network = Network.open(spark, input_dir)
    feeds = create_backfill_streams(
        write_tables(root / "inbox", stream_tables), store, batches=1
    )
    build_code_lists(spark, input_dir, store.folder)
    load_from_locations(
        network,
        {"bulk_a": bulk_dir, "bulk_b": empty_dir, "daily": empty_dir},
        store,
        run=1,
    )
    await_queries(
        start_differential_load(network, feeds, store, usage=feeds["practice_usage"])
    )
    assert patients(store) == [1, 2, 3, 4, 5]
    return root


@pytest.fixture
def folder(loaded, store, tmp_path):
    """Copy the loaded store and return a copy of the input directory without fact files."""
    copytree(loaded / "store", store.folder)
    ignore_fact_files = ignore_patterns(*(f"{feed.table}.*" for feed in FEEDS))
    return str(copytree(loaded / "input", tmp_path / "input", ignore=ignore_fact_files))


def test_deletions_and_opt_ins_use_facts_from_all_origins(spark, store, folder):
    deleted_events = [
        attack(1),
        attack(2),
        with_concept(attack(3), SECOND_CODE),
        attack(5, practice="B"),
    ]
    add_file(folder, "fact_deletions", map(notice_for, deleted_events))
    add_file(
        folder,
        "opt_outs",
        [("A", patient, day("2019-05-01"), True) for patient in (3, 4, 7)],
    )
    indicator_retractions(spark, folder, store.folder)
    assert patients(store) == [2]
    add_file(
        folder,
        "opt_outs",
        [("A", patient, day("2019-06-01"), False) for patient in (3, 4, 7)],
    )
    apply_retractions(Network.open(spark, folder), store)
    assert patients(store) == [2, 4]


def test_code_release_adds_and_removes_indicators_for_streamed_facts(
    spark, store, folder, tmp_path
):
    apply_code_release(
        spark,
        write_tables(tmp_path / "release", make_network_tables(FUTURE_CODE)),
        store.folder,
    )
    assert patients(store) == [1, 2, 4, 5, 6]


def test_backfill_uses_point_in_time_facts_from_all_origins(spark, store, folder):
    weeks_df = refresh_missing_weeks(spark, folder, store.folder, first_run_week=201901)
    assert sorted(weeks_df.select("iso_week", "asthma_attack").collect()) == [
        (1, 3),
        (2, 4),
    ]


def test_origins_relocate_with_store_and_missing_origin_raises_until_removed(
    spark, store, folder, tmp_path
):
    origins = read_origins(store)
    version = store.version(ORIGINS)
    missing_path = str(tmp_path / "lost")
    landing_dirs = {
        Path(origin.path).parent for origin in origins if origin.data_source is None
    }
    assert len(origins) == 8 and landing_dirs == {Path(store.path("landing"))}
    record_origins(store, origins)
    assert store.version(ORIGINS) == version
    record_origins(store, [Origin("clinical_events", missing_path)])
    with pytest.raises(FileNotFoundError, match="lost"):
        with_all_origins(Network.open(spark, folder), store)
    forget_origin(store, missing_path)
    assert set(read_origins(store)) == set(origins)
