"""Queries that run the corpus operators on the tables of a data folder with production parameters.

Each query takes a SparkSession and a folder containing ``<table>.parquet``, and reports on every row.
Texts, spans and lists are reported as counts and digests, which are cheap to compare between runs.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.llm import mixing, quality_rules, secret_ledger, url_filter
from hexloom.llm.decontamination import find_contamination
from hexloom.llm.language_model import score_texts
from hexloom.llm.near_duplicates import find_near_duplicates
from hexloom.llm.repeated_passages import remove_repeated_passages
from hexloom.llm.source_divergence import rank_source_divergence
from hexloom.llm.spans import total_length_sql
from hexloom.llm.token_alignment import align_tokens
from hexloom.llm.token_counts import count_tokens
from hexloom.llm.vocabularies import tokenizer_path
from hexloom.sources.workspace import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_BUDGET_RATIO = 1.5
MAX_COPIES = 2

REMOVAL_WINDOW_BYTES = 400
FLAG_WINDOW_BYTES = 200

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the per-kind counts and digest of ``base_spans``, and all ``spans`` as ``kind:start:end``.

    Spans are sorted by start, and then in the order of ``kinds``, with other kinds last.
    """

    def with_sort_key(span: Column) -> Column:
        rank = F.coalesce(
            F.nullifzero(F.array_position(F.lit(list(kinds)), span.kind)),
            F.lit(len(kinds) + 1),
        )
        return F.struct(
            span.start,
            rank,
            F.concat_ws(":", span.kind, span.start, span.end).alias("listed"),
        )

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(span_array, with_sort_key)).listed, ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def build_standard_mixture(sizes: DataFrame) -> mixing.Mixture:
    """Fit a mixture with cyclic source weights 3, 1, 2, a 150% word budget and at most two copies per document."""
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.fit_mixture(
        sizes,
        mixing.compute_source_targets(sizes, weights, MIXTURE_BUDGET_RATIO, MAX_COPIES),
        MAX_COPIES,
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets using a new ledger. The counts and digest cover only the base rules."""
    ledger = secret_ledger.BlobLedger(spark, new_scratch_path(spark, "secret-ledger"))
    scanned = ledger.find_secrets(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        place=["doc_id"],
    )
    kinds = [rule.kind for rule in secret_ledger.BASE_RULES]
    base_findings = F.filter("findings", lambda finding: finding.kind.isin(kinds))
    return scanned.select(
        "doc_id", *span_report_columns(F.col("findings"), base_findings, kinds)
    )


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the standard mixture samples from each document."""
    sizes = mixing.compute_document_sizes(read_table(spark, folder, "documents"))
    return build_standard_mixture(sizes).plan(sizes)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics, whether it fails the minimal policy, and whether it passes the prose policy."""
    metrics = quality_rules.write_quality_metrics(
        read_table(spark, folder, "documents"),
        new_scratch_path(spark, "quality-ledger"),
    )
    return quality_rules.apply_policy(metrics, quality_rules.PROSE).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def url_verdicts(
    spark: SparkSession, folder: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on ``url`` and ``blocked`` in ``labelled``.

    If ``labelled`` is omitted, a bounded sample of the pages is labelled by URL keywords.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    if labelled is None:
        labelled = url_filter.label_by_keywords(pages)
    classified = url_filter.classify_urls(
        pages, url_filter.train_url_model(labelled), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, training on the 90% whose id has a CRC-32 not divisible by 10."""
    return score_texts(
        read_table(spark, folder, "documents"),
        F.crc32(F.col("doc_id").cast("string")) % 10 != 0,
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match the benchmark verbatim, and which items they match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = F.sort_array(F.array_distinct("matches.item_id"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a minimum similarity of 0.75."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document after removing every 400-byte substring that occurs more than once.

    A fifty-word passage is usually shorter than that, so 200-byte repeats are flagged without being
    removed: ``n_flagged`` counts the bytes they cover, and ``has_repeats`` indicates whether any exist.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(
        documents, REMOVAL_WINDOW_BYTES, flag_window=FLAG_WINDOW_BYTES
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        f"{total_length_sql('removed')} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        f"{total_length_sql('flagged')} AS n_flagged",
        "size(flagged) > 0 AS has_repeats",
    )


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and byte-level BPE token counts, and whether it exceeds a 1,024-token context."""
    return count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token alignment between two tokenizers, and how common its links are in the corpus."""

    def hash_groups(groups: str) -> str:
        return groups and hashlib.sha256(groups.encode()).hexdigest()

    tokenizer_paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    aligned = align_tokens(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        *tokenizer_paths,
        summarise=hash_groups,
    )
    return aligned.by_row().selectExpr("* EXCEPT (groups)", "groups AS groups_sha256")


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report pairwise term divergence between same-language sources, and each source's 200 most distinctive terms."""
    return rank_source_divergence(read_table(spark, folder, "documents"))


# Equivalent DuckDB query for ``divergence_report``, computed term by term without bitsets.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
sources AS (SELECT DISTINCT lang, source FROM texts),
kept AS (SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
counts AS (SELECT lang, source, term, count(*) AS in_source FROM uses GROUP BY ALL),
shares AS (
    SELECT lang, source, term, in_source,
        1 + 1000000000::HUGEINT * (coalesce(in_source, 0) + 1) // sum(coalesce(in_source, 0) + 1) OVER own AS p,
        1 + 1000000000::HUGEINT * (in_lang + 1) // sum(in_lang + 1) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
),
pairs AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
scored AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN pairs USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM scored
QUALIFY part = 'pair' OR rank <= 200
"""
