"""Tests for the control totals of a published edition."""

from cohortlens.jobs.editions import summarise_edition
from tests.comparing import assert_same_rows
from tests.reading import shuffled
from tests.records import make_dataframe

BASE_SCHEMA = "year_week int, practice_id string, scope string, uci double"


def test_distinct_practice_count_is_exact_without_shuffling_all_rows(spark, tmp_path):
    weeks = [*range(202001, 202054), 202101]
    keys = [(week, f"P{i}") for i in range(60) for week in weeks if (week + i) % 7]
    keys += [*keys[:9], (202001, None), (202102, None)]
    measure_schema = "measure string, numerator bigint, denominator bigint, rate double"
    rates_df = make_dataframe(
        spark,
        [(*key, "Practice", None, "Share", 1, 4, 0.25) for key in keys],
        f"{BASE_SCHEMA}, {measure_schema}",
    )
    rates_df.coalesce(2).write.parquet(f"{tmp_path}/rates")
    ratios_df = make_dataframe(
        spark, [], f"{BASE_SCHEMA}, relievers bigint, preventers bigint, ratio double"
    )
    ratios_df.write.parquet(f"{tmp_path}/ratios")
    expected_sql = """
        SELECT year_week, scope, measure, count(*) AS row_count, count(DISTINCT practice_id) AS practices,
            sum(numerator) AS numerator_total, sum(denominator) AS denominator_total, sum(rate) AS value_total,
            sum(uci) AS uci_total
        FROM {rates} GROUP BY ALL"""
    summary_df = summarise_edition(spark, str(tmp_path))
    assert_same_rows(summary_df, spark.sql(expected_sql, rates=rates_df))
    assert shuffled(summary_df) < len(keys) / 3
