"""Test every report and pipeline stage with empty tables, edge-case rows and conflicting column names."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortlens.llm import queries
from cohortlens.llm.language import fit_language_model, identify_language
from cohortlens.llm.licenses import scan_licenses
from cohortlens.llm.queries import read_table
from corpus_pipeline import STAGES
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENTS_SCHEMA, words, write_corpus

REPORTS = (
    queries.source_mix,
    queries.embedding_neighbours,
    queries.benchmark_contamination,
    queries.document_licenses,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.personal_data_spans,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.page_texts,
    queries.filter_interactions,
    queries.document_token_counts,
    queries.token_alignments,
)
JOBS = {report.__name__: report for report in REPORTS} | {
    name: lambda spark, corpus_dir, stage=stage: stage(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    for name, stage in STAGES
}
EDGE_CASE_DOCUMENT_COUNT = 14
ROW_COUNT_OVERRIDES = {"embedding_neighbours": 2, "filter_interactions": 3 * 120 * 5}


def make_edge_case_tables():
    """Build tables with nulls in every column, duplicates and very long text. The email address and token are fake."""
    rng = random.Random(0)
    item = " ".join(words(rng, 20))
    long_text = " ".join(words(rng, 60_000))
    texts = [
        None,
        "",
        " \n",
        "\0",
        "😀",
        f"{long_text} {item} a@b.org token=abcdefg cc by",
        long_text,
        "tie",
        "tie",
        item,
    ]
    rows = [
        (n, text, "en" if n % 2 else None, f"s{n % 2}" if n % 3 else None, None)
        for n, text in enumerate(texts)
    ]
    return {
        "documents": [
            *rows,
            rows[7],
            (7, "another version", "de", "s1", 3),
            (None, "no id"),
            (None, None),
        ],
        "labels": [
            (0, 1),
            (7, 1),
            (7, 0),
            (8, None),
            (None, 1),
            (99, 1),
            *((n, 0) for n in range(1, 7)),
        ],
        "benchmark": [(0, item), (0, item), (None, item), (1, None), (2, "")],
        "embeddings": [
            (0, [1, 2]),
            (0, [1, 2]),
            (1, [2, 4]),
            (2, [1, 2]),
            (50, None),
            (None, [1, 1]),
        ],
        "pages": [
            (None, None, None),
            *[(0, None, f"<p>{text}") for text in texts],
            *[(1, "u", "")] * 3,
        ],
    }


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    corpus_dirs = {
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
        "odd": write_corpus(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "clashing": write_corpus(
            tmp_path_factory.mktemp("clashing"),
            clashing=True,
            **make_edge_case_tables(),
        ),
    }

    def run_job(name):
        return {
            scenario: JOBS[name](spark, corpus_dir).toArrow()
            for scenario, corpus_dir in corpus_dirs.items()
        }

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    selected_jobs = {test.callspec.params["name"] for test in tests}
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in JOBS if name in selected_jobs}
    pool.shutdown(cancel_futures=True)


def to_row_counter(table, columns):
    return Counter(tuple(row.values()) for row in table.select(columns).to_pylist())


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    empty, baseline = (
        results[name].result()[scenario] for scenario in ("empty", "odd")
    )
    assert (len(empty), empty.schema.names, empty.schema.types) == (
        0,
        baseline.schema.names,
        baseline.schema.types,
    )


@pytest.mark.parametrize("name", [report.__name__ for report in REPORTS])
def test_report_handles_edge_case_rows_and_ignores_extra_columns(results, name):
    baseline, conflicting = (
        results[name].result()[scenario] for scenario in ("odd", "clashing")
    )
    assert len(baseline) == ROW_COUNT_OVERRIDES.get(name, EDGE_CASE_DOCUMENT_COUNT)
    assert to_row_counter(conflicting, conflicting.column_names) == to_row_counter(
        baseline, baseline.column_names
    )


def test_scans_tolerate_invalid_utf8(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, concat('cc by ', string(X'C3FF')) AS text, 'en' AS lang"
    )
    assert scan_licenses(invalid_utf8_df).select("n_words", "licenses").first() == (
        3,
        ["cc-by"],
    )
    assert identify_language(
        invalid_utf8_df, fit_language_model(invalid_utf8_df)
    ).select("lang_pred").first() == ("en",)


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_passes_extra_columns_through_unchanged(results, name):
    baseline, conflicting = (
        results[name].result()[scenario] for scenario in ("odd", "clashing")
    )
    assert baseline.column_names == DOCUMENTS_SCHEMA.names + ["copy"] * (
        name == "mixing"
    )
    assert to_row_counter(conflicting, baseline.column_names) == to_row_counter(
        baseline, baseline.column_names
    )
    extra_columns = [
        column for column in CONFLICTING_COLUMNS if column not in baseline.column_names
    ]
    assert set(to_row_counter(conflicting, extra_columns)) == {
        tuple(f"own {column}" for column in extra_columns)
    }
