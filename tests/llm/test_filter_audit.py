"""Tests for the filter audit against a reference that applies every filter order to each document."""

import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import pytest

from cohortlens.llm import filter_audit
from cohortlens.llm.definitions import FILTER_INTERACTIONS_SQL
from cohortlens.llm.filter_audit import audit_filters, compute_failure_masks
from cohortlens.llm.queries import filter_interactions
from cohortlens.operators.placement import BROADCAST_SETTING
from cohortlens.session import temporary_settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    get_physical_plan,
    table,
    words,
    write_corpus,
)


def get_failed_filters(row, rows):
    doc_id, text = row[0], row[1] or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(tokens) < 200,
        "B": 100 * len(set(tokens)) < 50 * len(tokens),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            None not in (doc_id, other[0])
            and other[0] < doc_id
            and (other[1] or "") == text
            for other in rows
        ),
    }
    return {code for code, failed in failures.items() if failed}


def reference_audit_report(rows, labels):
    toxic_ids, good_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    report = []
    for lang in {row[2] or "" for row in rows}:
        docs = [
            (row[0], get_failed_filters(row, rows))
            for row in rows
            if (row[2] or "") == lang
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining, dropped = docs, []
            for step, code in enumerate(order, 1):
                newly_dropped = [doc for doc in remaining if code in doc[1]]
                remaining = [doc for doc in remaining if code not in doc[1]]
                redundant = sum(code in fails for _, fails in dropped)
                unique = sum(fails == {code} for _, fails in docs)
                label_counts = (
                    sum(doc_id in ids for doc_id, _ in newly_dropped)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        code,
                        (
                            lang,
                            order,
                            step,
                            len(remaining),
                            len(newly_dropped),
                            redundant,
                            unique,
                            *label_counts,
                        ),
                    )
                )
                shapley[code] += len(newly_dropped)
                dropped = dropped + newly_dropped
        report += [(*counts, shapley[code]) for code, counts in steps]
    return sorted(report)


@pytest.mark.parametrize(
    "text_hash",
    [filter_audit.TEXT_HASH, "length(text) % 3"],
    ids=["usual", "colliding"],
)
def test_audit_matches_reference_for_every_order_and_step(
    spark, tmp_path, monkeypatch, text_hash
):
    monkeypatch.setattr(filter_audit, "TEXT_HASH", text_hash)
    rng = random.Random(0)
    tokens = [f"w{i}" for i in range(200)]
    texts = [
        None,
        "",
        " \t",
        "\x0b".join(tokens),
        " ".join(tokens[1:]),
        "\xa0".join(tokens),
        "É😀" * 9,
    ]
    texts += map(
        " ".join,
        [tokens[:100] * 2, tokens[:100] * 2 + ["w0"], tokens[:99] * 2 + ["W0"] * 2],
    )
    texts += [
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        *(f"{' '.join(words(rng, 200))} {symbol}" for symbol in "#$%&*|^"),
    ]
    rows = [
        (n, rng.choice(texts), rng.choice(["en", "de", "", None]))
        for n in rng.sample(range(-20, 100), 90)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, texts[3], "en"),
        (None, texts[3], "en"),
        *[(500, "twin", "fr")] * 2,
    ]
    labels = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([0, 1, None]),
            rng.choice([0, 1, None]),
        )
        for _ in range(90)
    ]
    report = filter_interactions(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    )
    assert sorted(report.collect()) == reference_audit_report(rows, labels)


def test_report_matches_reference_sql(spark, data_dir):
    path = data_dir / "sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.read_parquet(str(path / f"{name}.parquet")).create_view(name)
    assert_same_rows(
        filter_interactions(spark, str(path)),
        connection.sql(FILTER_INTERACTIONS_SQL).to_arrow_table(),
    )


def test_self_join_distributes_skewed_text_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "'' AS part", "string(if(id % 3 = 0, -1, id div 3)) AS text"
    )
    df = df.selectExpr("*", "xxhash64(text) AS hash", "1L AS bytes")
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(
        spark,
        {
            **settings,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_SETTING: "-1",
        },
    ):
        duplicates_df = filter_audit._find_exact_duplicates(df, df)
        partition_counts = Counter(
            duplicates_df.selectExpr("spark_partition_id()").collect()
        )
        assert re.search("SortMergeJoin .*LeftSemi", get_physical_plan(duplicates_df))
    assert partition_counts.total() == 3999 and max(partition_counts.values()) < 600


def test_supports_custom_filters_grouping_and_orders(spark):
    corpus = documents(
        spark, [(1, "a b", None, "web"), (2, "a b", None, "web"), (3, "a", None, "web")]
    )
    labels = spark.createDataFrame(table([], LABELS_SCHEMA))
    assert sorted(
        compute_failure_masks(corpus, "source", ["size(words) > 1"])
        .select("doc_id", "failed")
        .collect()
    ) == [
        (1, 0b01),
        (2, 0b11),
        (3, 0b00),
    ]
    report = audit_filters(
        corpus, labels, "source", {"L": "size(words) > 1"}, "X", orders=["XL"]
    )
    assert sorted(report.collect()) == [
        ("web", "XL", 1, 2, 1, 0, 0, 0, 0, 1),
        ("web", "XL", 2, 1, 1, 1, 1, 0, 0, 3),
    ]
    with pytest.raises(ValueError, match="a letter of its own"):
        audit_filters(corpus, labels, copy_filter="A")
