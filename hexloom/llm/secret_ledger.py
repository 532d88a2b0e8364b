"""Incrementally scan every version of every file for secrets.

The history table has one row per file version, with its ``text``. Each distinct text is a *blob*,
identified by its content hash. A ledger records the rule versions applied to each blob and their
findings. A run scans only the (blob, rule version) pairs missing from the ledger: new content with
all rules, and existing content with new or modified rules.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.llm.batches import flatten_lists, map_texts
from hexloom.llm.frames import (
    with_lookup_value,
    content_hash,
    materialize,
    temp_column_name,
    text_or_empty,
)
from hexloom.llm.spans import redact_spans
from hexloom.operators.lookup import Lookup
from hexloom.sources.folders import Folder
from hexloom.sources.workspace import PARQUET_OPTIONS, observe

_FINDINGS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, rule_version: string>>"
)
_LEDGER_ENTRY_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule, valid in both RE2 and Python. The matched ``group`` needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches that satisfy ``min_length``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Assignments to credential-like names, cloud access key IDs, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Match a private key through its END line, regardless of its body. For a truncated key, match everything that looks
# like a header or base64 line (even if quoted, escaped or commented out), plus one final short line.
_KEY_BEGIN = "-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_UP_TO_KEY_END = "[^-]*(?:-{1,4}[^-]+)*-{5,}END [A-Z0-9 ]*-----"
_LINE_BREAK = r"""(?:[\s"',+#>*/-]|\\+[nrt])*"""
_KEY_LINES = rf"(?:{_LINE_BREAK}(?:[A-Z][\w-]*: [^\n\\]*|[A-Za-z0-9+/=\\]{{16,}}))*(?:{_LINE_BREAK}[A-Za-z0-9+/=]+)?"

# The base rules plus private keys, JSON Web Tokens, HTTP bearer tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", f"{_KEY_BEGIN}(?:{_UP_TO_KEY_END}|{_KEY_LINES})"),
    # Consume the whole header even if no token follows, so the regex never rescans it.
    SecretRule("web_token", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{8,})?", group=1),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)


def _scan(rules: Sequence[SecretRule], texts: pa.Array, done: pa.Array) -> pa.Array:
    """Return the findings for each text, skipping the rules whose indices are in its ``done`` list."""
    is_pending = np.ones((len(rules), len(texts)), bool)
    is_pending[
        flatten_lists(done),
        np.repeat(np.arange(len(texts)), pc.list_value_length(done)),
    ] = False
    findings = [[] for _ in range(len(texts))]
    for rule, pending_mask in zip(rules, is_pending):
        label = {"kind": rule.kind, "rule_version": rule.version}
        # Prefilter with RE2, which rules out most texts in one linear pass but cannot list the matches.
        has_match = pc.match_substring_regex(
            texts.filter(pending_mask), rule.pattern
        ).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(pending_mask)[has_match]:
            findings[row] += (
                {"start": start, "end": end} | label
                for start, end in rule.find(texts[row].as_py())
            )
    fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "rule_version": pa.string(),
    }
    return pa.array(findings, pa.list_(pa.struct(fields)))


class BlobLedger:
    """A Parquet log of scans that stores match offsets, never secrets. Its directory need not exist yet.

    The ledger is append-only, and each entry holds its rule versions together with all their findings.
    An interrupted run therefore leaves a valid ledger, and the next run scans the remainder.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = F.lit([rule.version for rule in self._rules]).cast(
            "array<string>"
        )

    def entries(self) -> DataFrame:
        """Return one row per blob and run: ``blob``, the ``rule_versions`` applied, and their ``findings``."""
        paths = [f"{self._folder.path}/scans"] if self._folder.has("scans") else []
        return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*paths)

    def update(
        self, history: DataFrame, place: Sequence[str] = ("path", "version")
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Among rows that share a blob, the ``place`` columns select one to supply the text, so deduplication
        shuffles only hashes. These columns may be null or non-unique: tied rows produce a single entry.
        """
        hashed_df = history.select(
            content_hash(text_or_empty()).alias("blob"),
            F.xxhash64(*place).alias("place"),
            text_or_empty().alias("text"),
        )
        blobs_df, observation = observe(
            self._blobs(hashed_df),
            pairs="coalesce(sum(n_due), 0)",
            due="count_if(n_due > 0)",
            exceptions="count_if(is_exception)",
        )
        blobs_df = materialize(blobs_df)
        if observation.get["pairs"]:
            # Join the texts to the smaller lookup: the exceptions on a first run, the few new blobs on later runs.
            use_exceptions = observation.get["exceptions"] < observation.get["due"]
            lookup_df = blobs_df.where(
                "is_exception" if use_exceptions else "n_due > 0"
            ).select("blob", "elected", "done")
            joined_df = Lookup.of(lookup_df).join(
                hashed_df, ["blob"], "left" if use_exceptions else "inner"
            )
            pending_df = joined_df.where(
                f"elected IS NULL OR (elected = place AND size(done) < {len(self._rules)})"
            )
            self._record_scans(
                pending_df.withColumn("done", F.coalesce("done", F.array()))
            )
        return observation.get["pairs"]

    def _blobs(self, hashed_df: DataFrame) -> DataFrame:
        """Return each blob with its selected location (``elected``) and already applied rule indices (``done``).

        ``is_exception`` flags duplicated or previously scanned blobs, where not every row needs every rule.
        """
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        applied_versions = F.array_intersect(
            self._versions, F.coalesce("seen", F.array())
        )
        done = F.transform(
            applied_versions,
            lambda version: (F.array_position(self._versions, version) - 1).cast(
                "short"
            ),
        )
        return (
            hashed_df.groupBy("blob")
            .agg(F.min("place").alias("elected"), F.count("*").alias("copies"))
            .join(scanned_df, "blob", "left")
            .select("blob", "elected", "copies", done.alias("done"))
            .selectExpr(
                "*",
                f"{len(self._rules)} - size(done) AS n_due",
                "copies + size(done) > 1 AS is_exception",
            )
        )

    def _record_scans(self, pending_df: DataFrame) -> None:
        entries_df = pending_df.select(
            "blob",
            F.filter(
                self._versions, lambda _, index: ~F.array_contains("done", index)
            ).alias("rule_versions"),
            map_texts(
                partial(_scan, self._rules),
                _FINDINGS_TYPE,
                F.make_valid_utf8("text"),
                "done",
            ).alias("findings"),
        )
        entries_df.distinct().write.mode("append").options(**PARQUET_OPTIONS).parquet(
            f"{self._folder.path}/scans"
        )

    def _joined(
        self, history: DataFrame, place: Sequence[str], output_col: str
    ) -> DataFrame:
        self.update(history, place)
        findings_df = self.entries().select(
            F.col("blob").alias("key"), F.explode("findings").alias("finding")
        )
        current_df = findings_df.where(
            F.array_contains(self._versions, F.col("finding.rule_version"))
        )
        by_blob_df = current_df.groupBy("key").agg(
            F.sort_array(F.collect_set("finding")).alias("value")
        )
        return with_lookup_value(
            history, content_hash(text_or_empty()), Lookup.of(by_blob_df), output_col
        )

    def find_secrets(
        self, history: DataFrame, place: Sequence[str] = ("path", "version")
    ) -> DataFrame:
        """Update the ledger and add the current rules' ``findings`` to every row.

        Each finding has ``start`` and ``end`` offsets in code points, ``kind`` and ``rule_version``, and findings
        are sorted by those fields. Texts are scanned in full; null or empty texts have no findings. Duplicate
        rows are preserved, empty input gives empty output, and an existing ``findings`` column is overwritten.
        """
        temp_col = temp_column_name()
        return (
            self._joined(history, place, temp_col)
            .withColumn("findings", F.coalesce(temp_col, F.array()))
            .drop(temp_col)
        )

    def redact_secrets(
        self, history: DataFrame, place: Sequence[str] = ("path", "version")
    ) -> DataFrame:
        """Redact every finding in ``text``, keeping all rows and columns. Texts without findings are unchanged."""
        temp_col = temp_column_name()
        return (
            self._joined(history, place, temp_col)
            .withColumn("text", redact_spans(F.col("text"), F.col(temp_col)))
            .drop(temp_col)
        )
