"""Tests comparing the generic operators with brute-force implementations on seeded random data."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations_with_replacement, groupby

import numpy as np
import pytest

from cohortlens.operators import graph
from cohortlens.operators.constraints import Constraints, find_violations
from cohortlens.operators.graph import (
    find_cycles,
    hops_per_shuffle,
    find_reachable_nodes,
)
from cohortlens.operators.keys import filter_new_rows
from cohortlens.operators.overlap import count_shared_items
from cohortlens.operators.peers import leave_one_out_total, with_week_totals
from cohortlens.operators.periods import merge_periods
from cohortlens.operators.placement import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from cohortlens.operators.ranking import number_rows
from cohortlens.operators.regression import with_residuals
from cohortlens.operators.spans import (
    forward_fill,
    consecutive_runs,
    explode_weeks,
    resolve_overlaps_by_min,
    running_totals,
)
from cohortlens.session import temporary_settings
from tests.records import OPEN_END_DATE, make_dataframe

SPANS_SCHEMA = "key int, first_week int, last_week int, value int"


def to_row_counter(df, *columns):
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def spans(rng):
    starts = [rng.randrange(40) for _ in range(60)]
    return [
        (rng.randrange(12), start, start + rng.randrange(9), rng.randrange(-5, 5))
        for start in starts
    ] * 2


@pytest.fixture(params=[DEFAULT_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    with temporary_settings(spark, {BROADCAST_SETTING: str(request.param)}):
        yield


def test_find_reachable_nodes_returns_shortest_paths_through_cycles_and_diamonds(
    spark, rng, either_join
):
    chain = [(node, node + 1) for node in range(100, 119)]
    edges = (
        [(rng.randrange(30), rng.randrange(30)) for _ in range(45)]
        + chain * 3
        + [(7, 7), (119, 110)]
    )
    seeds = [("one", 100), ("two", 7), ("two", 3), ("alone", 999)]
    expected = Counter()
    for group in {group for group, _ in seeds}:
        visited, frontier = set(), {source for name, source in seeds if name == group}
        for distance in range(1, len(edges)):
            frontier = {
                target for source, target in edges if source in frontier
            } - visited
            visited |= frontier
            expected.update((group, node, distance) for node in frontier)
    edges_df = make_dataframe(spark, edges, "source bigint, target bigint")
    reachable_df = find_reachable_nodes(
        edges_df, make_dataframe(spark, seeds, "name string, source bigint")
    )
    assert to_row_counter(reachable_df, "name", "node", "distance") == expected


def test_dense_graph_paths_are_deduplicated_after_every_hop(spark):
    layered_edges = [
        (node, target)
        for node in range(150)
        for target in range(180)
        if target // 30 == node // 30 + 1
    ]
    dense_df = make_dataframe(spark, layered_edges, "source bigint, target bigint")
    tree_df = spark.range(1, 1000).selectExpr("id div 20 AS source", "id AS target")
    assert [
        hops_per_shuffle(edges_df) for edges_df in (dense_df, tree_df, tree_df.limit(0))
    ] == [1, 4, 4]
    reachable_df = find_reachable_nodes(
        dense_df, make_dataframe(spark, [("top", 0)], "name string, source bigint")
    )
    assert to_row_counter(reachable_df, "node", "distance") == Counter(
        (node, node // 30) for node in range(30, 180)
    )


def test_find_cycles_excludes_nodes_outside_cycles(spark):
    cycle_edges = [
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (4, 3),
        (7, 8),
        (8, 7),
        (8, 7),
        (20, 20),
    ]
    acyclic_edges = [
        (-1, 0),
        (0, 1),
        (4, 5),
        (5, 6),
        (6, 7),
        (8, 9),
        (9, 10),
        (None, 1),
        (2, None),
    ]
    schema = "source bigint, target bigint"
    cycles_df = find_cycles(make_dataframe(spark, cycle_edges + acyclic_edges, schema))
    assert sorted(cycles_df.collect()) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (7, 7),
        (8, 7),
        (20, 20),
    ]
    assert find_cycles(make_dataframe(spark, acyclic_edges, schema)).isEmpty()


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of every intermediate result written by the graph operators."""
    row_counts = []

    def wrap_writer(write):
        def write_and_count(df):
            row_counts.append((written_df := write(df)).count())
            return written_df

        return write_and_count

    for name in ("materialise", "as_table"):
        monkeypatch.setattr(graph, name, wrap_writer(getattr(graph, name)))
    return row_counts


def test_search_iteration_writes_only_nodes_reached_from_frontier(spark, rows_written):
    path_df = spark.range(40).selectExpr("id AS source", "id + 1 AS target")
    assert (
        find_reachable_nodes(
            path_df, path_df.selectExpr("source", "'top' AS name").where("source = 0")
        ).count()
        == 40
    )
    assert len(rows_written) == 5 and max(rows_written) == 9


def test_long_cycle_is_found_in_few_iterations_without_transitive_closure(
    spark, rows_written
):
    cycle_df = spark.range(300).selectExpr("(id + 1) % 300 AS source", "id AS target")
    assert to_row_counter(find_cycles(cycle_df), "cycle_id") == {(0,): 300}
    assert len(rows_written) < 25 and max(rows_written) == 2 * 300


def test_cycles_match_strongly_connected_components(spark, rng):
    edges = [
        (node, node + rng.choice([-2, -1, 1, 2, 3, 5]))
        for node in rng.choices(range(60), k=130)
    ]
    reachable = np.zeros((70, 70), bool)
    reachable[tuple(zip(*edges))] = True
    for via in range(70):
        reachable |= np.outer(reachable[:, via], reachable[via])
    expected = {
        node: int(mutual.argmax())
        for node, mutual in enumerate(reachable & reachable.T)
        if mutual.any()
    }
    assert len(set(expected.values())) > 3
    assert (
        dict(
            find_cycles(
                make_dataframe(spark, edges, "source bigint, target bigint")
            ).collect()
        )
        == expected
    )


def test_resolve_overlaps_by_min(spark, spans):
    active_values = defaultdict(list)
    for key, first_week, last_week, value in spans:
        for week in range(first_week, last_week + 1):
            active_values[key, week].append(value)
    actual_df = explode_weeks(
        resolve_overlaps_by_min(
            make_dataframe(spark, spans, SPANS_SCHEMA), ["key"], "value"
        )
    )
    assert to_row_counter(actual_df, "key", "week", "value") == Counter(
        (*key_week, min(values)) for key_week, values in active_values.items()
    )


def test_running_totals(spark, spans):
    counts, sums = Counter(), Counter()
    for key, first_week, last_week, value in spans:
        for week in range(first_week, last_week + 1):
            counts[key, week] += 1
            sums[key, week] += value
    totals_df = running_totals(
        make_dataframe(spark, spans, SPANS_SCHEMA),
        ["key"],
        {"spans": "1", "total": "value"},
    )
    actual = to_row_counter(
        explode_weeks(totals_df).where("spans > 0"), "key", "week", "spans", "total"
    )
    assert actual == Counter(
        (*key_week, count, sums[key_week]) for key_week, count in counts.items()
    )


def test_forward_fill_joins_histories_as_of_each_week(spark, rng):
    weeks = range(10, 30)
    left, right = (
        [(rng.randrange(8), rng.randrange(40), rng.randrange(99)) for _ in range(40)]
        for _ in range(2)
    )

    def get_max_as_of(history, key, week):
        return max(
            (
                value
                for row_key, start_week, value in history
                if row_key == key and start_week <= week
            ),
            default=None,
        )

    states = [
        (key, week, get_max_as_of(left, key, week), get_max_as_of(right, key, week))
        for key in range(8)
        for week in weeks
    ]
    histories = make_dataframe(spark, left, "key int, week int, a int"), make_dataframe(
        spark, right, "key int, week int, b int"
    )
    actual = to_row_counter(
        explode_weeks(forward_fill(histories, ["key"], weeks)), "key", "week", "a", "b"
    )
    assert actual == Counter(state for state in states if state[2:] != (None, None))


def test_consecutive_runs(spark):
    df = make_dataframe(
        spark,
        [(1, week) for week in (3, 1, 2, 5, 7, 8)] + [(2, 4)],
        "key int, week int",
    )
    actual = to_row_counter(
        consecutive_runs(df, ["key"]), "key", "first_week", "last_week", "weeks"
    )
    assert actual == Counter([(1, 1, 3, 3), (1, 5, 5, 1), (1, 7, 8, 2), (2, 4, 4, 1)])


def test_merge_periods_returns_contiguous_date_ranges(spark, rng):
    base_date = date(2020, 2, 1)
    periods = [
        (rng.randrange(6), start, start + rng.randint(-2, 6))
        for start in rng.choices(range(60), k=70)
    ]
    expected = Counter([(9, base_date, OPEN_END_DATE, 1)])
    for key in range(6):
        key_periods = [
            range(start, end + 1)
            for row_key, start, end in periods
            if row_key == key and start <= end
        ]
        for _, run in groupby(
            enumerate(sorted({day for days in key_periods for day in days})),
            lambda pair: pair[1] - pair[0],
        ):
            days = [day for _, day in run]
            merged_count = sum(period.start in days for period in key_periods)
            expected[
                key,
                base_date + timedelta(days[0]),
                base_date + timedelta(days[-1]),
                merged_count,
            ] += 1
    rows = [
        (key, base_date + timedelta(start), base_date + timedelta(end))
        for key, start, end in periods
    ]
    df = make_dataframe(
        spark,
        [*rows, (9, base_date, None), (9, None, base_date)],
        "key int, start_date date, end_date date",
    )
    assert (
        to_row_counter(
            merge_periods(df, ["key"]), "key", "start_date", "end_date", "source_rows"
        )
        == expected
    )


def test_leave_one_out_total_returns_full_total_for_null_value(spark):
    df = make_dataframe(
        spark,
        [(1, "A", 10), (1, "B", 30), (1, "C", None), (2, "A", None)],
        "week int, name string, n bigint",
    )
    actual = to_row_counter(
        with_week_totals(df, ["n"]), "week", "name", leave_one_out_total("n")
    )
    assert actual == Counter([(1, "A", 30), (1, "B", 10), (1, "C", 40), (2, "A", None)])


def test_number_rows_across_partitions(spark, rng, either_join):
    rows = [
        (rng.choice("hhhhhhabc"), rng.choice([None, *range(5)]), row_id)
        for row_id in range(900)
    ]
    expected = Counter()
    for group in "habc":
        members = sorted(
            (score is not None, score or 0, row_id)
            for name, score, row_id in rows
            if name == group
        )
        expected.update(
            (row[2], position, len(members))
            for position, row in enumerate(members, start=1)
        )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        numbered_df = number_rows(
            make_dataframe(spark, rows, "name string, score int, id int"),
            ["name"],
            ["score", "id"],
        )
    assert to_row_counter(numbered_df, "id", "position", "group_size") == expected


@pytest.mark.parametrize("set_count", [3, 64, 130])
def test_count_shared_items(spark, rng, set_count):
    set_numbers = [*rng.choices(range(set_count), k=250), *[set_count - 1] * 250]
    memberships = [
        (rng.randrange(2), rng.randrange(40), number) for number in set_numbers
    ]
    sets_by_item = defaultdict(set)
    for group, item, number in memberships:
        sets_by_item[group, item].add(number)
    pair_counts = Counter(
        (group, *pair)
        for (group, _), numbers in sets_by_item.items()
        for pair in combinations_with_replacement(sorted(numbers), 2)
    )
    df = make_dataframe(spark, memberships, "kind int, item int, set_number int")
    actual = to_row_counter(
        count_shared_items(df, ["kind"], ["item"], set_count),
        "kind",
        "first_set",
        "second_set",
        "shared",
    )
    assert actual == Counter((*pair, n) for pair, n in pair_counts.items())


def test_residuals_match_least_squares_with_redundant_regressor(spark, rng):
    rows = [
        (series, step, rng.random() + series * step)
        for series in range(2)
        for step in range(30)
    ]
    regressors = ["1", "t", "0", "sin(t)"]
    fitted_df = with_residuals(
        make_dataframe(spark, rows, "series int, t int, y double"),
        ["series"],
        "y",
        regressors,
        "t < 24",
    )
    actual = (
        np.array([row.residual for row in fitted_df.orderBy("series", "t").collect()])
        .reshape(2, 30)
        .T
    )
    targets = np.array([row[2] for row in rows]).reshape(2, 30).T
    design_matrix = np.column_stack([np.ones(30), np.arange(30), np.sin(np.arange(30))])
    np.testing.assert_allclose(
        actual,
        targets - design_matrix @ np.linalg.lstsq(design_matrix[:24], targets[:24])[0],
        atol=1e-10,
    )


def test_filter_new_rows(spark, either_join):
    df = spark.range(12).selectExpr("id", "date_from_unix_date(int(id % 2)) AS day")
    new_df = filter_new_rows(
        df.where("id >= 8"), df.where("id < 10"), ["id", "day"], "day"
    )
    assert to_row_counter(new_df, "id") == Counter([(10,), (11,)])


def test_find_violations_reports_invalid_keys_and_rows(spark):
    rows = [
        (1, "ab"),
        (1, "é😀"),
        (1, "a  "),
        (None, "a"),
        (None, None),
        (2, "a"),
        (2, "x"),
    ]
    constraints = Constraints(
        ["id"],
        required=["code"],
        widths={"code": 2},
        key_scope="code IS DISTINCT FROM 'x'",
    )
    violations_df = find_violations(
        make_dataframe(spark, rows, "id int, code string"), constraints
    ).orderBy("check_name", "violations")
    assert [
        (row.check_name, json.loads(row.record), row.violations)
        for row in violations_df.collect()
    ] == [
        ("key", {}, 1),
        ("key", {"id": 1}, 2),
        ("required", {}, 1),
        ("width", {"id": 1, "code": "a  "}, 1),
    ]
