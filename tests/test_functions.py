import random
import statistics
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cohortlens.functions import dates
from cohortlens.functions.counters import pack_counters
from cohortlens.functions.expressions import case_when, literal, is_in, recode
from cohortlens.functions.statistics import (
    stddev_from_moments,
    normal_bounds,
    rounded_quotient,
    wilson_bounds,
)
from cohortlens.functions.text import code_join_key, label, parse_code
from cohortlens.operators.frames import extend, summarise
from cohortlens.study import StudyConfig
from tests.records import day, make_dataframe


def evaluate(spark, rows, schema, *expressions):
    return [
        tuple(row)
        for row in make_dataframe(spark, rows, schema)
        .selectExpr(*expressions)
        .collect()
    ]


def test_weeks_match_iso_calendar(spark):
    years = (1, 1899, 1969, *range(2014, 2028))
    input_dates = [
        date(year, 12, 20) + timedelta(offset) for year in years for offset in range(25)
    ]
    week_expr = dates.week_number_expr("day")
    actual = evaluate(
        spark, zip(input_dates), "day date", week_expr, *dates.week_columns(week_expr)
    )
    for input_date, (week_number, year_week, year, iso_week, start, end) in zip(
        input_dates, actual, strict=True
    ):
        assert (year, iso_week) == input_date.isocalendar()[:2]
        assert (
            week_number
            == dates.week_number(input_date)
            == dates.week_number_of_iso(year_week)
        )
        assert year_week == dates.iso_number(week_number)
        assert (start, end) == (
            dates.week_start_date(week_number),
            dates.week_end_date(week_number),
        )
        assert start == input_date - timedelta(input_date.weekday())


def test_week_from_iso_returns_null_for_invalid_weeks(spark):
    valid_weeks = [(2019, 1), (2020, 53), (1, 1), (9998, 52)]
    invalid_weeks = [
        (2019, 53),
        (2020, 0),
        (2020, 54),
        (0, 1),
        (9999, 1),
        (2**31 - 1, 1),
        (2020, 2**31 - 1),
        (None, 1),
    ]
    actual = evaluate(
        spark,
        valid_weeks + invalid_weeks,
        "y int, w int",
        dates.year_week(dates.week_from_iso("y", "w")),
    )
    assert actual == [(year * 100 + week,) for year, week in valid_weeks] + [
        (None,)
    ] * len(invalid_weeks)


def test_date_range_formats_week_start_and_end(spark):
    rows = [(dates.week_number_of_iso(201901),)]
    assert evaluate(spark, rows, "week int", dates.date_range()) == [
        ("2018-12-31 - 2019-01-06",)
    ]


def test_leap_day_birthday_falls_on_1_march_in_non_leap_years(spark):
    rows = [
        (day("2016-02-29"), day(text))
        for text in ("2017-02-28", "2017-03-01", "2020-02-28", "2020-02-29")
    ]
    ages = evaluate(
        spark, rows, "born date, day date", dates.completed_years("born", "day")
    )
    assert ages == [(0,), (1,), (3,), (4,)]
    birthdays = evaluate(
        spark,
        rows[:1],
        "born date, day date",
        *(dates.anniversary("born", age) for age in (1, 4)),
    )
    assert birthdays == [(day("2017-03-01"), day("2020-02-29"))]


def test_events_start_one_year_before_study_start():
    assert StudyConfig().events_start == day("2018-01-01")
    assert StudyConfig(start=day("2020-02-29")).events_start == day("2019-02-28")


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "é\n",
        "",
        None,
        True,
        -3,
        0.1,
        date.max,
    ],
)
def test_literals_round_trip_through_sql(spark, value):
    assert evaluate(spark, [(1,)], "id int", literal(value)) == [(value,)]


def test_lookups_fall_back_to_default(spark):
    expressions = (
        recode("n", {1: "one"}, "other"),
        case_when({"small": "n < 2", "any": "n < 9"}),
        is_in("n", []),
    )
    assert evaluate(spark, [(1,), (None,)], "n int", *expressions) == [
        ("one", "small", False),
        ("other", None, False),
    ]


def test_label_lowercases_and_trims_only_trailing_spaces(spark):
    labels = evaluate(
        spark, [("Asthma  ",), (" Asthma\t",)], "text string", label("text")
    )
    assert labels == [("asthma",), (" asthma\t",)]


def test_parse_code_accepts_only_signed_ascii_integers(spark):
    valid_codes = {"12": 12, " 012 ": 12, "12 ": 12, "+12": 12, "-12": -12, "-0": 0}
    valid_codes |= {"0" * 30 + "7": 7, str(2**63 - 1): 2**63 - 1}
    invalid_codes = [
        "12.0",
        "1e3",
        "12\n",
        "\t12",
        "1 2",
        "١٢",
        "+",
        "+-1",
        "",
        None,
        str(2**63),
    ]
    actual = evaluate(
        spark,
        zip([*valid_codes, *invalid_codes]),
        "code string",
        parse_code("code"),
        code_join_key("code"),
    )
    assert actual[: len(valid_codes)] == [
        (value, str(value)) for value in valid_codes.values()
    ]
    assert all(
        value is None and key in (None, text)
        for text, (value, key) in zip(invalid_codes, actual[len(valid_codes) :])
    )


def test_quotients_round_half_up(spark):
    rows = [(1, 512), (1, 2560), (2, 3), (1, 0), (None, 1)]
    expected = [(0.00195313,), (0.00039063,), (0.66666667,), (None,), (None,)]
    assert (
        evaluate(spark, rows, "n bigint, d bigint", rounded_quotient("n", "d"))
        == expected
    )


def test_wilson_bounds(spark):
    rows = [(0.1, 100), (0.0, 7), (1.0, 7), (0.5, 0), (None, None), (1.5, 4)]
    actual = evaluate(spark, rows, "p double, n bigint", *wilson_bounds("p", "n"))
    assert actual[0] == (0.05522854, 0.1743673)
    assert (actual[1][0], actual[2][1]) == (0, 1)
    assert actual[3:] == [(None, None)] * 3


def test_normal_bounds_are_not_clipped(spark):
    rows = [(2.0, 0.5, 25), (1.0, 1.0, 1), (1.0, None, 4), (1.0, 1.0, 0)]
    expected = [(1.804, 2.196), (-0.96, 2.96), (None, None), (None, None)]
    assert (
        evaluate(
            spark,
            rows,
            "mean double, sd double, n bigint",
            *normal_bounds("mean", "sd", "n"),
        )
        == expected
    )


def test_stddev_from_moments_is_exact_for_large_samples(spark):
    scaled_values = [33333333, 100000000, 1400000000, 66666667]
    moments = [
        (
            len(scaled_values),
            sum(scaled_values),
            sum(value**2 for value in scaled_values),
        ),
        (10**12, 10**12 * 133333333, 10**12 * 133333333**2),
        (1, 5, 25),
        (0, 0, 0),
    ]
    rows = [
        (count, Decimal(total), Decimal(sum_squares))
        for count, total, sum_squares in moments
    ]
    schema = "n bigint, s decimal(22, 0), q decimal(38, 0)"
    actual = evaluate(spark, rows, schema, stddev_from_moments("n", "s", "q"))
    assert actual == [
        (round(statistics.stdev(scaled_values) / 1e8, 8),),
        (0,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize("at_most", [63, 64, 2**31, 2**61])
def test_packed_counters_do_not_overflow_into_adjacent_fields(spark, at_most):
    limits = [63, 0, 63, 63, *random.Random(1).choices(range(64), k=20)]
    pack_exprs, unpack_exprs = pack_counters(
        {f"c{i}": f"id < {limit}" for i, limit in enumerate(limits)}, at_most
    )
    sums_df = summarise(
        spark.range(63),
        [],
        **{name: f"sum({expr})" for name, expr in pack_exprs.items()},
    )
    assert list(extend(sums_df, **unpack_exprs).select(*unpack_exprs).first()) == limits
