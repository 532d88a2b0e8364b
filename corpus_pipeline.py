"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory.

All stages process texts without truncation and pass unknown columns through; only an input column
named ``copy`` is overwritten. IDs may be null or duplicated, a null source is treated as its own
source, and empty input produces empty output. The first stage drops null and empty texts; later
stages preserve them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.llm.decontamination import drop_contaminated
from hexloom.llm.frames import materialize, temp_column_name
from hexloom.llm.mixing import compute_document_sizes
from hexloom.llm.near_duplicates import drop_near_duplicates
from hexloom.llm.quality_rules import filter_low_quality
from hexloom.llm.queries import read_table, build_standard_mixture
from hexloom.llm.secret_ledger import BlobLedger
from hexloom.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the texts, keeping all rows and updating ``n_chars`` where the length changes."""
    ledger = BlobLedger(spark, new_scratch_path(spark, "secret-ledger"))
    original_length_col = temp_column_name()
    redacted = ledger.redact_secrets(
        docs.withColumn(original_length_col, F.length("text")), place=["doc_id"]
    )
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn(
            "n_chars",
            F.coalesce(F.nullif(F.length("text"), original_length_col), "n_chars"),
        )
    return redacted.drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet the per-source targets; ``copy`` numbers the repeats."""
    return build_standard_mixture(compute_document_sizes(docs)).apply(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
