"""Allow or block URLs using hand-written rules, falling back to logistic regression when no rule matches.

The features are hashed character n-grams of the host and path. The weights are embedded in the query plan
as a constant array, so scoring is a projection in built-in SQL, without a join or a shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import let
from hexloom.llm.frames import bounded_sample
from hexloom.sources.workspace import checkpoint, observe

GRAM_LENGTHS = (3, 4, 5)

# Keywords that flag a URL as gambling, adult content, or pharmacy, loan and piracy spam.
BLOCKLIST_WORDS = (
    *("casino", "poker", "roulette", "jackpot", "betting", "sportsbook"),
    *("porn", "xxx", "escorts", "camgirls"),
    *("viagra", "cialis", "pills", "payday", "warez", "keygen"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The host and path prefix, e.g. ``example.org/wiki/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )


def _ngram_hashes() -> Column:
    """Hash the distinct n-grams of ``host`` and ``path``, with boundary markers added and digits normalized to 0."""

    def ngram_hashes_sql(column: str, length: int) -> str:
        chars = ", ".join(f"letters[i + {offset}]" for offset in range(length))
        hashes = f"transform(sequence(0, size(letters) - {length}), i -> hash('{column}', {chars}))"
        return f"IF(size(letters) < {length}, array(), {hashes})"

    def features_sql(column: str) -> str:
        chars = f"split(concat('^', regexp_replace(lower({column}), '[0-9]', '0'), '$'), '')"
        return let(
            "letters",
            chars,
            f"concat({', '.join(ngram_hashes_sql(column, n) for n in GRAM_LENGTHS)})",
        )

    return F.expr(
        f"array_distinct(concat({features_sql('host')}, {features_sql('path')}))"
    )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression parameters: one weight per hash bucket, and the intercept."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self) -> Column:
        """Predict the block probability from the ``host`` and ``path`` columns."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # This matches the bucket that HashingTF assigns to an integer.
        logit = F.aggregate(
            _ngram_hashes(),
            F.lit(self.intercept),
            lambda acc, ngram: acc
            + F.get(weights, F.pmod(F.hash(ngram), len(self.weights))),
        )
        return 1 / (1 + F.exp(-logit))


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Bootstrap training labels for an unlabelled crawl, returning ``url`` and ``blocked``.

    A URL is blocked if a whole run of letters in its host or path equals one of the lowercase ``keywords``.
    A model trained on these labels also detects concatenated or misspelled keywords and terms that
    commonly co-occur with them. A null URL is not blocked.
    """
    tokens = F.split(F.lower(F.concat_ws("/", "host", "path")), r"\P{L}+")
    is_blocked = F.arrays_overlap(tokens, F.lit(list(keywords)).cast("array<string>"))
    return _with_host_and_path(pages.select("url")).select(
        "url", is_blocked.alias("blocked")
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    n_buckets: int = 2**14,
    reg_param: float = 1e-3,
) -> UrlModel:
    """Fit the model to a DataFrame with ``url`` and boolean ``blocked`` columns.

    At most ``max_examples`` distinct examples are sampled by hash. Rows are deduplicated, unlabelled
    rows are ignored, and a null URL has an empty host and path. With only one class or no rows,
    the model predicts the smoothed fraction of blocked examples for every URL.
    """
    examples = (
        _with_host_and_path(labelled_urls.select("url", "blocked"))
        .where("blocked IS NOT NULL")
        .drop("url")
    )
    sample = bounded_sample(examples, max_examples)
    sample = sample.select(
        _ngram_hashes().alias("grams"), F.col("blocked").cast("double").alias("label")
    )
    sample, class_counts = observe(
        sample, blocked="count_if(label = 1)", allowed="count_if(label = 0)"
    )
    sample = checkpoint(sample)
    if not all(class_counts.get.values()):
        return UrlModel(
            (0.0,),
            math.log(
                (class_counts.get["blocked"] + 1) / (class_counts.get["allowed"] + 1)
            ),
        )
    features = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets
    ).transform(sample)
    model = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4).fit(
        features
    )
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), round(model.intercept, 6)
    )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The longest matching rule takes precedence, with ties going to the first one listed.
    """
    pages = _with_host_and_path(pages)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_first_match(values: list[str]) -> Column:
        cases = (
            F.when(rule.fits(F.col("host"), F.col("path")), value)
            for rule, value in zip(sorted_rules, values)
        )
        return F.coalesce(*cases, F.lit(None).cast("string"))

    names = [rule.name for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return pages.withColumns(
        {"rule": get_first_match(names), "verdict": get_first_match(verdicts)}
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` for each ``url``.

    If no rule matches, a URL is blocked when its probability is strictly above the threshold. A URL that
    is null, empty or missing ``://`` is scored by the model with an empty host and path. Long URLs are
    processed in linear time without truncation. Rows are classified independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    scored = apply_url_rules(pages, rules).withColumn(
        "block_probability", model.block_probability()
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
