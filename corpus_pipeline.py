"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the corpus folder, from which it reads labels or
benchmark items as needed. Documents must have `doc_id`, `text` and `source` columns, all nullable.
Text is never truncated, extra columns are passed through, and empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.decontamination import drop_contaminated, split_items
from cohortlens.llm.jaccard import drop_near_duplicates
from cohortlens.llm.mixing import assign_cyclic_weights, mix_documents
from cohortlens.llm.queries import MIX_BUDGET, MIX_MAX_COPIES, MIX_WEIGHTS, read_table
from cohortlens.llm.secret_scan import redact_secrets
from cohortlens.llm.toxicity import drop_toxic, fit_from_labels
from cohortlens.session import get_shared_folder, unique_name


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the documents and labels in `sf_dir`.

    Each row is scored on its own text, with null treated as empty. Only positive (toxic) labels are used; if there
    are none, all rows are kept.
    """
    model = fit_from_labels(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item in `sf_dir`, and their duplicates. Keep rows with null text."""
    return drop_contaminated(docs, split_items(read_table(spark, sf_dir, "benchmark")))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret by replacing it with its type. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled copy of a document, numbered in `copy`.

    Null is treated as its own source, documents with no words are excluded, and duplicate rows count separately.
    """
    return mix_documents(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", blank_out_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to a new folder under `spark.checkpoint.dir`."""
    work_dir = f"{get_shared_folder(spark)}/{unique_name('corpus')}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_df = stage(spark, docs, sf_dir)
        output_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(output_df.schema).parquet(f"{work_dir}/{name}")
    return docs
