"""Test the study rules against hand-calculated examples.

The target week is 2019-W10, from Monday 4 March to Sunday 10 March. Its lead-in period starts on 2018-12-10.
"""

from functools import partial

import pytest

from cohortlens.jobs.code_lists import (
    CODE_LIST_FINDINGS,
    RULE_SNAPSHOT,
    build_code_lists,
)
from cohortlens.jobs.indicators import load_patient_indicators
from cohortlens.jobs.practice_weeks import PRACTICE_WEEKS
from cohortlens.jobs.publication import publish_rates, publish_ratios
from cohortlens.plans.network import Network
from cohortlens.reports.patient_weeks import patient_week_features
from cohortlens.sources.store import TableStore
from cohortlens.study import (
    ADMISSION,
    ATTACK,
    CASUALTY,
    DRUG_CATEGORIES,
    INHALERS,
    PLAN_DECLINED,
    PLAN_GIVEN,
    PREDNISOLONE,
    PREVENTER,
    RELIEVERS,
    REVIEW,
    StudyConfig,
)
from tests.records import (
    day,
    episode,
    event,
    issue,
    make_base_network,
    registration,
    write_tables,
)

WEEK_FILTER = "year_week = 201910"


def spell(**overrides):
    return "registrations", partial(registration, **overrides)


def asthma(start="2010-01-01", end=None):
    return "episodes", partial(episode, start=start, end=end)


def fact(on, category):
    table, make_row = (
        ("prescriptions", issue)
        if category in DRUG_CATEGORIES
        else ("clinical_events", event)
    )
    return table, partial(make_row, on=on, category=category)


def smoking(on, status):
    return "smoking_events", lambda patient_id: ("A", patient_id, day(on), status)


def vaccine(on):
    return "vaccinations", lambda patient_id: ("A", patient_id, day(on))


# One patient per case: (input records, expected column values). None means no output row is expected.
PATIENT_CASES = {
    "registered on the lead-in's first day": ([spell(start="2018-12-10")], {}),
    "registered a day too late": ([spell(start="2018-12-11")], None),
    "leaves on the Sunday": ([spell(end="2019-03-10")], {}),
    "leaves on the Saturday": ([spell(end="2019-03-09")], None),
    "adjoining spells are not joined": (
        [spell(end="2019-01-31"), spell(start="2019-02-01")],
        None,
    ),
    "the later spell is believed": (
        [spell(sex="F"), spell(sex="m ", start="2012-01-01")],
        {"sex": "M"},
    ),
    "five on the Sunday": (
        [spell(born="2014-03-10")],
        {"age": 5, "age_band": "05to15"},
    ),
    "five on the Monday after": (
        [spell(born="2014-03-11")],
        {"age": 4, "age_band": "00to04"},
    ),
    "born on the Sunday": ([spell(born="2019-03-10")], {"age": 0}),
    "not born yet": ([spell(born="2019-03-11")], None),
    "diagnosed before the lead-in": (
        [asthma("2018-12-09")],
        {"prevalent": True, "incident": False},
    ),
    "diagnosed within the lead-in": (
        [asthma("2018-12-10")],
        {"prevalent": True, "incident": True},
    ),
    "diagnosed after the week": ([asthma("2019-03-11")], {"prevalent": False}),
    "resolved before the Monday": ([asthma(end="2019-03-03")], {"prevalent": False}),
    "resolved on the Monday": ([asthma(end="2019-03-04")], {"prevalent": True}),
    "a relapse is new again": (
        [asthma(end="2018-01-01"), asthma("2019-02-01")],
        {"incident": True},
    ),
    "attack before the look-back": (
        [asthma(), fact("2019-02-03", ATTACK)],
        {"exacerbation_class": "None"},
    ),
    "attack in the look-back": (
        [asthma(), fact("2019-02-04", ATTACK)],
        {"exacerbation_class": "AsthmaAttack"},
    ),
    "attack without a diagnosis": (
        [fact("2019-03-05", ATTACK)],
        {"exacerbation_class": "None"},
    ),
    "admitted seven days on": (
        [asthma(), fact("2019-03-10", PREDNISOLONE), fact("2019-03-17", ADMISSION)],
        {"exacerbation_class": "HospitalAdmission"},
    ),
    "admitted eight days on": (
        [asthma(), fact("2019-03-10", PREDNISOLONE), fact("2019-03-18", ADMISSION)],
        {"exacerbation_class": "Prednisolone"},
    ),
    "casualty outranks admission": (
        [
            asthma(),
            *(
                fact("2019-03-05", category)
                for category in (ATTACK, ADMISSION, CASUALTY)
            ),
        ],
        {"exacerbation_class": "EmergencyDeptAttendance"},
    ),
    "admitted without a trigger": (
        [asthma(), fact("2019-03-05", ADMISSION)],
        {"exacerbation_class": "None"},
    ),
    "inhalers count category-days": (
        [
            asthma(),
            *(fact("2019-03-04", category) for category in INHALERS * 2),
            fact("2019-03-10", RELIEVERS[0]),
        ],
        {"relievers": 3, "preventers": 1},
    ),
    "last week's preventer gives no ratio": (
        [asthma(), fact("2019-03-04", RELIEVERS[0]), fact("2019-03-03", PREVENTER)],
        {"relievers": None, "preventers": None},
    ),
    "a former smoker": (
        [smoking("2001-01-01", "ActiveSmoker"), smoking("2018-12-10", "NON-SMOKER ")],
        {"smoking_status": "Ex-Smoker"},
    ),
    "non-smoker wins its day": (
        [smoking("2001-01-01", "Ex-Smoker"), smoking("2001-01-01", "Non-smoker")],
        {"smoking_status": "Non-smoker"},
    ),
    "an unrecognised status changes nothing": (
        [smoking("2001-01-01", "ActiveSmoker"), smoking("2002-01-01", "Vapes")],
        {"smoking_status": "ActiveSmoker"},
    ),
    "smoking recorded within the lead-in": (
        [smoking("2018-12-11", "ActiveSmoker")],
        {"smoking_status": "Unknown"},
    ),
    "a plan given wins its day": (
        [asthma(), fact("2018-05-01", PLAN_GIVEN), fact("2018-05-01", PLAN_DECLINED)],
        {"plan_given": True, "plan_declined": False},
    ),
    "a plan declined later": (
        [asthma(), fact("2018-05-01", PLAN_GIVEN), fact("2019-03-10", PLAN_DECLINED)],
        {"plan_given": False, "plan_declined": True},
    ),
    "no plan record": ([asthma()], {"plan_given": False, "plan_declined": False}),
    "reviewed twelve months ago": (
        [asthma(), fact("2018-03-10", REVIEW)],
        {"reviewed": True},
    ),
    "reviewed a day before that": (
        [asthma(), fact("2018-03-09", REVIEW)],
        {"reviewed": False},
    ),
    "vaccinated on the Sunday": ([vaccine("2019-03-10")], {"vaccinated": True}),
    "vaccinated later or on no date": (
        [vaccine("2019-03-11"), vaccine(None)],
        {"vaccinated": False},
    ),
}


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    tables = make_base_network()
    for patient_id, (records, _) in enumerate(PATIENT_CASES.values()):
        for table, make_row in (
            records if "registrations" in dict(records) else [spell(), *records]
        ):
            tables[table].append(make_row(patient_id))
    df = patient_week_features(
        spark, write_tables(tmp_path_factory.mktemp("patients"), tables)
    ).where(WEEK_FILTER)
    return {list(PATIENT_CASES)[row.patient_id]: row for row in df.collect()}


@pytest.mark.parametrize("case", PATIENT_CASES)
def test_patient_week_features(features, case):
    expected = PATIENT_CASES[case][1]
    if expected is None:
        assert case not in features
    else:
        assert features[case].asDict().items() >= expected.items()


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Return the published rates, ratios and practice-week rows for the target week.

    Practice A has 93 patients, 13 with asthma. B has 7 patients, 1 with asthma, and no practice key. C has no patients.
    """
    tables = make_base_network("ABC")
    tables["practice_keys"].remove(("B", "key B"))
    bands = [
        ("A", "2016", 1, 10),
        ("A", "2010", 2, 20),
        ("A", "1980", 9, 60),
        ("A", "1940", 1, 3),
        ("B", "1980", 1, 7),
    ]
    for band_index, (practice, birth_year, asthma_count, patient_count) in enumerate(
        bands
    ):
        patient_ids = range(100 * band_index, 100 * band_index + patient_count)
        tables["registrations"] += [
            registration(pid, born=f"{birth_year}-01-01", practice=practice)
            for pid in patient_ids
        ]
        tables["episodes"] += [
            episode(pid, practice=practice) for pid in patient_ids[:asthma_count]
        ]
    for practice, patient_id, reliever_count in (
        ("A", 200, 1),
        ("A", 201, 2),
        ("B", 400, 3),
    ):
        tables["prescriptions"].append(
            issue(patient_id, "2019-03-04", PREVENTER, practice=practice)
        )
        for issue_date in ["2019-03-04", "2019-03-05", "2019-03-06"][:reliever_count]:
            tables["prescriptions"].append(
                issue(patient_id, issue_date, RELIEVERS[0], practice=practice)
            )
    input_dir = write_tables(tmp_path_factory.mktemp("practices"), tables)
    store = TableStore(spark)
    rates = publish_rates(spark, input_dir, store.folder).where(WEEK_FILTER).collect()
    ratios = publish_ratios(spark, input_dir, store.folder).where(WEEK_FILTER).collect()
    return {
        **{
            (row.practice_id, row.scope, row.measure): (
                row.numerator,
                row.denominator,
                row.rate,
            )
            for row in rates
        },
        **{
            (row.practice_id, row.scope): (
                row.relievers,
                row.preventers,
                row.ratio_sd,
                row.ratio,
            )
            for row in ratios
        },
        **{
            row.practice_id: row
            for row in store.read(PRACTICE_WEEKS).where(WEEK_FILTER).collect()
        },
    }


def test_practice_without_key_is_unpublished_but_included_in_network(published):
    assert ("B", "Practice", "AsthmaPrevalence") not in published and (
        "B",
        "Practice",
    ) not in published
    assert published["A", "Network", "AsthmaPrevalence"] == (1, 7, 0.14285714)


def test_expected_practice_without_patients_has_null_metrics_and_network_comparator(
    published,
):
    assert published["C", "Practice", "AsthmaPrevalence"] == (None, None, None)
    assert published["C", "Network", "AsthmaPrevalence"] == (14, 100, 0.14)
    assert published["C", "Practice"] == (None, None, None, None)
    assert published["C", "Network"] == (6, 3, 1.0, 2.0)


def test_standardised_rates_round_to_four_decimals_and_skip_empty_age_bands(published):
    assert published["A", "Practice", "StandardisedAsthmaRate"] == (13, 93, 0.1753)
    assert published["A", "Network", "StandardisedAsthmaRate"] == (
        1,
        7,
        round(0.62 / 7, 4),
    )


def test_null_leave_one_out_stddev_falls_back_to_network_stddev(published):
    assert (published["A"].ratio_sd_excluding, published["B"].ratio_sd_excluding) == (
        None,
        0.70710678,
    )
    assert published["A", "Practice"] == (3, 2, 1.0, 1.5)
    assert published["A", "Network"] == (3, 1, 1.0, 3.0)


def test_counts_patients_without_exacerbations(published):
    assert (published["A"].asthma_exacerbations, published["A"].no_exacerbations) == (
        0,
        13,
    )


def test_patient_indicators_filter_and_deduplicate_facts(spark, tmp_path):
    tables = make_base_network()
    tables["clinical_events"] = [
        event(1, "2019-02-01", REVIEW, age=42),
        event(1, "2019-02-01", REVIEW, age=41),
        event(1, "2019-02-01", REVIEW, source="bulk_b", age=40),
        event(2, "2018-01-01", REVIEW, source="bulk_b", age=0),
        event(3, "2019-02-01", REVIEW, source="daily", age=120),
        *(event(90, "2019-02-01", REVIEW, age=age) for age in (-1, 121, None)),
        event(91, "2017-12-31", REVIEW),
        event(92, "2019-02-02", REVIEW, extract="2019-02-01"),
        event(93, "2019-02-01", REVIEW, source="elsewhere"),
        event(94, "2019-02-01", REVIEW, practice="unlisted"),
    ]
    tables["prescriptions"] = [
        issue(4, "2019-01-01", PREDNISOLONE, route="vendor", age=50, kind=""),
        issue(4, "2019-01-01", PREDNISOLONE, age=49),
        issue(5, "2019-02-01", PREVENTER, route="vendor", kind="R"),
        issue(95, "2018-12-31", PREVENTER),
        *(issue(96, "2019-02-01", PREDNISOLONE, kind=kind) for kind in ("r ", None)),
    ]
    input_dir = write_tables(tmp_path, tables)
    df = load_patient_indicators(spark, input_dir).select(
        "patient_id", "age", "category_type", "kind", "load_week"
    )
    assert sorted(map(tuple, df.collect())) == [
        (1, 41, "C", "Bulk", 201908),
        (2, 0, "C", "Bulk", 201908),
        (3, 120, "C", "Differential", 201912),
        (4, 50, "D", "Bulk", 201908),
        (5, 40, "D", "Bulk", 201908),
    ]
    restricted_df = Network.open(
        spark, input_dir, StudyConfig(vendor_coded_drugs=(PREDNISOLONE,))
    ).tagged_facts(DRUG_CATEGORIES)
    assert {row.patient_id for row in restricted_df.collect()} == {4}


def test_build_code_lists_handles_hierarchy_with_diamond_and_cycle(
    spark, tmp_path, store
):
    edges = [(2, 1), (3, 1), (4, 2), (4, 3), (5, 4), (7, 6), (6, 7)]
    rules = [(REVIEW, "subtree", 1), (REVIEW, "minus_subtree", 3)]
    rules += [(ATTACK, "descendants", 3), (ATTACK, "descendants", 6)]
    tables = {
        "concept_links": [(child, parent, "is_a") for child, parent in edges],
        "code_rules": [(1, *rule, None, None) for rule in rules * 2],
        "concept_terms": [
            (1, "synonym", "b"),
            (1, "synonym", "a"),
            (2, "preferred", "z"),
            (2, "synonym", "a"),
        ]
        + [
            (concept_id, "preferred", "x" * length)
            for concept_id, length in ((4, 255), (5, 256), (6, 1))
        ],
    }
    rows = build_code_lists(
        spark, write_tables(tmp_path, tables), store.folder
    ).collect()
    assert {row.code: row.term for row in rows if row.category == REVIEW} == {
        "1": "a",
        "2": "z",
    }
    assert sorted(row.code for row in rows if row.category == ATTACK) == [
        "4",
        "5",
        "6",
        "7",
    ]
    assert store.read(RULE_SNAPSHOT).count() == len(rules)
    assert sorted(
        row.check_name for row in store.read(CODE_LIST_FINDINGS).collect()
    ) == ["required", "width"]
