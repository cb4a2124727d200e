"""Predefined reports that each apply one operator to a full corpus table and summarise the output.

The corpus directory contains `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each as `<table>.parquet`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import is_in
from cohortlens.llm.alignment import align_tokens, count_links, score_links
from cohortlens.llm.decontamination import flag_contaminated, split_items
from cohortlens.llm.encoders import TokenizerFile
from cohortlens.llm.filter_audit import audit_filters
from cohortlens.llm.html_text import extract_main_text
from cohortlens.llm.jaccard import JaccardJoin
from cohortlens.llm.language import fit_language_model, identify_language
from cohortlens.llm.license_rules import CORE_PHRASES, SIGNATURES
from cohortlens.llm.licenses import scan_licenses
from cohortlens.llm.mixing import assign_cyclic_weights, plan_mix
from cohortlens.llm.neighbours import nearest_neighbours
from cohortlens.llm.pii import find_personal_data
from cohortlens.llm.secret_scan import find_secrets
from cohortlens.llm.spans import listed, filter_by_kind
from cohortlens.llm.token_counts import count_tokens
from cohortlens.llm.toxicity import fit_from_labels, score_toxicity
from cohortlens.operators.frames import extend
from cohortlens.operators.placement import materialise
from cohortlens.sources.inputs import table_path

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(input_dir, table_name))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix sized at 150% of the corpus.

    Source weights cycle through 5, 2 and 1, and each document is used at most twice.
    """
    documents = read_table(spark, input_dir, "documents")
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, MIX_WEIGHTS),
        MIX_BUDGET,
        MIX_MAX_COPIES,
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five nearest in the full table by cosine similarity."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 50 = 0"), embeddings, k=5)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item, with the evidence for each document's strongest match."""
    benchmark_items = split_items(read_table(spark, input_dir, "benchmark"))
    return flag_contaminated(read_table(spark, input_dir, "documents"), benchmark_items)


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licence labels, with the match count and positions of the three core phrases."""
    scanned_df = scan_licenses(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    core_expr = f"filter(detections, found -> {is_in('found.rule', map(SIGNATURES.index, CORE_PHRASES))})"
    return extend(scanned_df, core=core_expr).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(core)) AS n_base",
        "array_min(core.first_word) AS first_word",
        "array_max(core.first_word) AS last_word",
        "array_join(sort_array(array_distinct(core.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(core.label, licenses)), ',') AS labels",
        "score",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training for evaluation."""
    documents = _with_holdout_flag(
        read_table(spark, input_dir, "documents"), folds=4, held_out=2
    )
    model = fit_language_model(documents.where("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, input_dir, "documents"), width=4, threshold=0.85
    ).components()


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a hash for the four most common kinds."""
    spans_df = find_personal_data(read_table(spark, input_dir, "documents"))
    return _span_report(spans_df, ("email", "ip", "card", "phone"))


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a hash for the three generic kinds."""
    return _span_report(
        find_secrets(read_table(spark, input_dir, "documents")),
        ("assign", "access", "hex"),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are `held_out` of training for evaluation."""
    documents = _with_holdout_flag(
        read_table(spark, input_dir, "documents"), folds=3, held_out=1
    )
    model = fit_from_labels(
        documents.where("NOT held_out"), read_table(spark, input_dir, "labels")
    )
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report what five quality filters remove per language, at each step of all 120 filter orderings.

    The filters reject texts that are short (A), repetitive (B), heavily uppercase (C), contain certain symbols (D) or
    are duplicates (E).
    """
    return audit_filters(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )


def document_token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 512,
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents that exceed the context window."""
    documents = read_table(spark, input_dir, "documents")
    counts_df = count_tokens(
        documents, TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts_df.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {context_tokens} AS over_limit"
    )


def token_alignments(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = (
        TokenizerFile.read(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned_df = align_tokens(read_table(spark, input_dir, "documents"), *tokenizers)
    aligned_df = materialise(
        extend(
            aligned_df, groups_sha256="if(n_groups = 0, '', sha2(groups, 256))"
        ).drop("groups")
    )
    scored_df = score_links(aligned_df, count_links(aligned_df))
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _with_holdout_flag(documents: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Flag one fold as `held_out`, assigning folds by a checksum of `doc_id`. Null ids are never held out."""
    return extend(documents, held_out=f"crc32(string(doc_id)) % {folds} <=> {held_out}")


def _span_report(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report a count for each of `kinds`, a hash of their spans for comparing scans, and the full list of spans."""
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_by_kind('spans', [kind])})) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({listed(filter_by_kind('spans', kinds))}, 256) AS base_sha256",
        f"{listed('spans')} AS spans",
    )
