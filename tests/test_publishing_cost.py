"""Tests for the shuffle cost of validating a published table's key and querying the dashboard."""

import pytest

from cohortlens.jobs.databases import _build_dashboard_query
from cohortlens.jobs.editions import publish_figures
from cohortlens.operators import constraints
from cohortlens.operators.frames import summarise
from cohortlens.session import unique_name
from cohortlens.sources.catalog import Database
from tests.reading import shuffled
from tests.records import make_dataframe

KEY = ["year_week", "practice_id"]
SCHEMA = "year_week int, practice_id string"
VALID_ROWS = [(week, practice) for practice in "AB" for week in range(-128, 512)]


def test_validating_unique_weekly_key_shuffles_few_rows(spark, monkeypatch):
    shuffle_counts = []

    def summarise_spy(*args, **aggregates):
        grouped_df = summarise(*args, **aggregates)
        shuffle_counts.append(shuffled(grouped_df))
        return grouped_df

    monkeypatch.setattr(constraints, "summarise", summarise_spy)
    constraints.require_key(make_dataframe(spark, VALID_ROWS, SCHEMA), KEY, "figures")
    assert 0 < sum(shuffle_counts) < len(VALID_ROWS) / 20


@pytest.mark.parametrize("offender", [(63, "A"), (-1, "B"), (None, "A"), (5, None)])
def test_duplicate_or_null_weekly_key_is_rejected(spark, offender):
    with pytest.raises(
        constraints.ConstraintError, match=f"'year_week': {offender[0]},"
    ):
        constraints.require_key(
            make_dataframe(spark, [*VALID_ROWS, offender], SCHEMA), KEY, "figures"
        )


def test_dashboard_query_has_single_shuffle_and_no_map_side_aggregation(
    spark, store, capsys
):
    database = Database(store, unique_name("test").replace("-", "_"))
    publish_figures(database)
    spark.sql(_build_dashboard_query(database.name)).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan
