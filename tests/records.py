"""Builders for test input tables. All patients, practices and codes are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.sources.inputs import SCHEMAS
from cohortlens.study import (
    CATEGORIES,
    CLINICAL_CATEGORIES,
    DRUG_CATEGORIES,
    PLAN_GIVEN,
    PREVENTER,
    RELIEVERS,
)

Tables = dict[str, list[tuple]]

OPEN_END_DATE = date(9999, 12, 31)
# One concept or product per category. The IDs exceed double precision, so they would collide if cast to double.
CODES = {
    category: 900_000_000_000_000_001 + index
    for index, category in enumerate(CATEGORIES)
}


def day(iso_date: str | None) -> date | None:
    return date.fromisoformat(iso_date) if iso_date else None


def make_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def write_tables(directory: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    directory.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), directory / f"{name}.parquet"
        )
    return str(directory)


def make_base_network(practices: Iterable[str] = ("A",), last_week: int = 12) -> Tables:
    """Build a network with one code per category, no patients, and three sources per practice in early 2019."""
    runs = [{"script": "PracticeUsage", "end_time": datetime(2020, 1, 1, tzinfo=UTC)}]
    sources = [
        ("bulk_a", "Bulk", 201908, None),
        ("bulk_b", "Bulk", 201908, None),
        ("daily", "Differential", None, runs),
    ]
    tables = {name: [] for name in SCHEMAS} | {"data_sources": sources}
    for index, category in enumerate(CATEGORIES):
        if category in CLINICAL_CATEGORIES:
            tables["code_rules"].append(
                (index, category, "self", CODES[category], None, None)
            )
        else:
            tables["code_rules"].append(
                (index, category, "ingredient", index, None, None)
            )
            tables["code_rules"].append(
                (index, category, "vendor", None, category, category)
            )
            tables["concept_links"].append((CODES[category], index, "has_ingredient"))
    for practice in practices:
        tables["practice_keys"].append((practice, f"key {practice}"))
        tables["practice_usage"] += [
            (source[0], practice, 2019, week, False)
            for source in sources
            for week in range(1, last_week + 1)
        ]
    return tables


def event(
    patient: int,
    on: str,
    category: str,
    *,
    source="bulk_a",
    age=40,
    practice="A",
    extract="2019-12-31",
):
    return source, practice, patient, day(on), age, CODES[category], day(extract)


def issue(
    patient: int,
    on: str,
    category: str,
    *,
    source="bulk_a",
    age=40,
    practice="A",
    kind="A",
    route="product",
):
    codes = (None, str(CODES[category])) if route == "product" else (category, None)
    return (
        source,
        practice,
        patient,
        day(on),
        age,
        kind,
        *codes,
        "EMIS Web",
        day("2019-12-31"),
    )


def registration(
    patient: int,
    *,
    born="1980-06-15",
    sex="F",
    start="2010-01-01",
    end=None,
    practice="A",
):
    return practice, patient, day(born), sex, day(start), day(end)


def episode(
    patient: int,
    start: str = "2010-01-01",
    end: str | None = None,
    *,
    group="Asthma",
    practice="A",
):
    return practice, patient, group, day(start), day(end) or OPEN_END_DATE


def with_concept(row, concept):
    return (*row[:5], concept, *row[6:])


def notice_for(row):
    return (*row[1:3], "clinical_events", row[3], row[5], None, None, row[6])


def make_three_practice_network() -> Tables:
    """Build three practices of two asthma patients each, with 2018 plans and week 6 inhaler ratios from 1 to 6."""
    tables = make_base_network("ABC", last_week=8)
    for patient, practice in enumerate("AABBCC", 1):
        tables["registrations"].append(registration(patient, practice=practice))
        tables["episodes"].append(episode(patient, practice=practice))
        tables["smoking_events"].append(
            (practice, patient, day("2010-01-01"), "ActiveSmoker")
        )
        tables["vaccinations"].append((practice, patient, day("2010-01-01")))
        tables["clinical_events"].append(
            event(patient, f"2018-0{patient}-01", PLAN_GIVEN, practice=practice)
        )
        prescriptions = [
            (4, PREVENTER),
            *((4 + offset, RELIEVERS[0]) for offset in range(patient)),
        ]
        tables["prescriptions"] += [
            issue(patient, f"2019-02-{day_of_month:02}", drug, practice=practice)
            for day_of_month, drug in prescriptions
        ]
    return tables


def generate_edge_case_network(seed: int) -> Tables:
    """Generate a random network with few patients and records clustered around year ends and 29 February."""
    rng = random.Random(seed)
    choice = rng.choice
    tables = make_base_network(practices=())
    practices = ["A", "A", "a", "B'é", "", " ", "too long"]
    sources = [
        "Bulk_b",
        "bulk_B",
        "bulk a/1",
        "",
        "daily",
        "daily",
        "daily",
        "Daily 2",
        "uncatalogued",
    ]
    boundary_dates = [
        day(text)
        for text in (
            "2019-01-01",
            "2019-02-28",
            "2020-02-29",
            "2020-06-28",
            "2021-01-03",
        )
    ]

    def random_date(spread: int = 20) -> date:
        return choice([*boundary_dates, date(2021, 2, 28)]) + timedelta(
            rng.randint(-spread, spread) * choice([0, 1, 1, 1])
        )

    def random_patient_key() -> tuple[str, int]:
        return choice(practices), choice([-1, 0, 1, 2, 2**62, 5])

    def maybe_edge_case(default, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.1 else default

    def random_fact() -> tuple[tuple, date]:
        base_date = random_date(choice([8, 40, 200]))
        fact_date = maybe_edge_case(
            base_date,
            None,
            date(1900, 1, 1),
            date(2017, 12, 31),
            date(2018, 1, 1),
            OPEN_END_DATE,
        )
        age = maybe_edge_case(rng.randint(38, 41), None, -1, 0, 120, 121)
        return (
            choice(sources),
            *random_patient_key(),
            fact_date,
            age,
        ), base_date + timedelta(choice([-1, 0, 0, 1, 3, 6, 9, 28, 29, 300]))

    sundays = [
        datetime(2019, 1, 6, tzinfo=UTC) + timedelta(weeks=week) for week in range(116)
    ]
    runs = [
        {
            "script": maybe_edge_case(
                choice(["PracticeUsage", "practiceusage  "]),
                None,
                "Import",
                " PracticeUsage",
            ),
            "end_time": maybe_edge_case(
                sunday
                + choice(
                    [timedelta(0), timedelta(microseconds=1), timedelta(hours=85)]
                ),
                None,
            ),
        }
        for sunday in sundays
    ]
    tables["data_sources"] = [
        ("Bulk_b", "Bulk", 202040, None),
        ("bulk_B", "Bulk", 202026, []),
        ("bulk a/1", "differential", None, [None]),
        ("", "Bulk", 202026, runs[::2]),
        ("unused", "Bulk", 201901, None),
        ("daily", "Differential", None, runs[1::2]),
        ("Daily 2", "Differential", 201905, None),
    ]
    tables["practice_keys"] = [
        (practice, f"key {practice}")
        for practice in ("A", "a", "", "too long", "closed")
    ]
    weeks = [sunday.isocalendar()[:2] for sunday in sundays] + [
        (2018, 52),
        (2021, 20),
        (9998, 1),
        (1, 1),
    ]
    invalid_weeks = [
        (2019, 53),
        (2020, 0),
        (2020, 54),
        (0, 1),
        (9999, 1),
        (2**31 - 1, 2**31 - 1),
        (2020, -(2**31)),
    ]
    tables["practice_usage"] = [
        (choice(practice_sources), practice, *week, rng.random() < 0.15)
        for practice in [*practices, "closed"]
        for practice_sources in [rng.sample(sources, 8)]
        for week in weeks + invalid_weeks
        if rng.random() < 0.9
    ]

    concepts = [
        *(CODES[category] for category in CLINICAL_CATEGORIES),
        *range(100, 130),
    ]
    products = [
        *(CODES[category] for category in DRUG_CATEGORIES),
        12,
        -12,
        0,
        2**63 - 1,
    ]
    vendor_codes = [
        *DRUG_CATEGORIES,
        "Rx1",
        "RX1",
        "Rx1  ",
        " Rx1",
        "",
        " ",
        None,
        "a code of over twenty letters",
    ]
    elements = [
        "self",
        "descendants",
        "subtree",
        "subtree",
        "minus_self",
        "minus_subtree",
        "SELF",
    ]
    tables["concept_links"] += [
        (child, child - 1, "is_a") for child in range(101, 114)
    ] + [(110, 112, "is_a")]
    for _ in range(25):
        tables["concept_links"].append(
            (
                choice(concepts[23:]),
                choice(concepts[9:]),
                maybe_edge_case("is_a", "IS_A", "replaced_by"),
            )
        )
        category = maybe_edge_case(choice(CLINICAL_CATEGORIES), "Gout", "asthmareview")
        rule = (
            rng.randint(0, 99),
            category,
            choice(elements),
            maybe_edge_case(choice(concepts[9:]), None, 0),
            None,
            None,
        )
        tables["code_rules"].append(rule)
    for _ in range(10):
        tables["concept_links"].append(
            (choice(products), rng.randint(9, 13), "has_ingredient")
        )
        rule = (
            7,
            choice(DRUG_CATEGORIES),
            "vendor",
            None,
            choice(vendor_codes),
            choice([None, "b", "B"]),
        )
        tables["code_rules"].append(rule)
    terms = ["", "a", "Z", "é", "\uffff", "😀", "two\nlines ", "x" * 256]
    tables["concept_terms"] = [
        (
            choice(concepts + products),
            choice(["preferred", "synonym", "other"]),
            choice(terms),
        )
        for _ in range(70)
    ]

    for _ in range(4000):
        common_fields, extract_date = random_fact()
        tables["clinical_events"].append(
            (
                *common_fields,
                maybe_edge_case(choice(concepts[: choice([9, 9, 39])]), None, 0, -5),
                extract_date,
            )
        )
    code_formats = [
        "{}",
        "{}",
        "{}",
        " {} ",
        "{} ",
        "+{}",
        "000{}",
        "-{}",
        "{}.0",
        "{}\n",
        "\t{}",
        "{}0",
        "",
        " ",
    ]
    for _ in range(4000):
        common_fields, extract_date = random_fact()
        codes = choice(vendor_codes), maybe_edge_case(
            choice(code_formats).format(choice(products)), None, "1e1", "١٢", "+"
        )
        kind = choice(["A", "R", "R", "r ", " R", "", None])
        system = choice(["EMIS Web", "emis WEB ", "Other", None])
        tables["prescriptions"].append(
            (*common_fields, kind, *codes, system, extract_date)
        )

    birth_dates = [
        date(2004, 2, 29),
        date(2016, 2, 29),
        date(1956, 2, 29),
        date(1955, 3, 1),
        date(1900, 1, 1),
        None,
    ]
    groups = ["Asthma", "Asthma", "ASTHMA ", "AsthmaSuspected", " Asthma", "Diabetes"]
    statuses = [
        "ActiveSmoker",
        "Non-smoker",
        "Non-smoker",
        "NON-SMOKER ",
        "Ex-Smoker",
        "Vapes",
        "",
        None,
    ]
    for _ in range(90):
        start = random_date(60) - timedelta(choice([84, 84, 900]))
        end = choice([None, OPEN_END_DATE, random_date(), random_date(300)])
        sex = choice(["M", "F", "f ", "m", "U", "", "all"])
        tables["registrations"].append(
            (
                *random_patient_key(),
                choice([*birth_dates, random_date()]),
                sex,
                start,
                end,
            )
        )
        start = random_date(100)
        end = choice(
            [
                OPEN_END_DATE,
                random_date(),
                start + timedelta(rng.randint(-3, 3)),
                start + timedelta(200),
            ]
        )
        tables["episodes"].append(
            (
                *random_patient_key(),
                choice(groups),
                maybe_edge_case(start, None, date(1, 1, 1)),
                end,
            )
        )
        tables["smoking_events"] += [
            (*patient_key, event_date, choice(statuses))
            for patient_key, event_date in [
                (
                    random_patient_key(),
                    maybe_edge_case(random_date() - timedelta(84), None, OPEN_END_DATE),
                )
            ]
            * choice([1, 2, 3])
        ]
    tables["vaccinations"] = [
        (*random_patient_key(), maybe_edge_case(random_date(), None, OPEN_END_DATE))
        for _ in range(30)
    ]
    # Add enough healthy patients to one practice that its confidence intervals do not overlap the network's.
    tables["registrations"] += [
        registration(patient_id, practice="a") for patient_id in range(100, 140)
    ]
    tables["episodes"] += [
        episode(patient_id, practice="a") for patient_id in (100, 101)
    ]

    for name, rows in tables.items():
        if name not in ("data_sources", "practice_keys"):
            rows += rng.sample(rows, len(rows) // 10)
        if name in ("clinical_events", "prescriptions"):
            rows += [
                (choice(sources), *row[1:4], rng.randint(38, 41), *row[5:])
                for row in rng.sample(rows, 800)
            ]
        rng.shuffle(rows)

    for name in ("clinical_events", "prescriptions"):
        for row in rng.choices(tables[name], k=900):
            codes = (
                (row[5], None, None)
                if name == "clinical_events"
                else (None, row[6], row[7])
            )
            target_table = maybe_edge_case(name, "prescriptions", "other")
            deletion_date = row[-1] + timedelta(choice([-1, 0, 1, 400]))
            tables["fact_deletions"].append(
                (*row[1:3], target_table, row[3], *codes, deletion_date)
            )
    tables["opt_outs"] = [
        (*random_patient_key(), choice(boundary_dates[:2]), rng.random() < 0.3)
        for _ in range(30)
    ]
    return tables
