"""Bernoulli naive Bayes over features in long format.

The vocabulary of hashes is unbounded, so weights are stored in a table instead of a dense vector.
Weights are fixed-point integers, which makes predictions independent of Spark's summation order.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.operators.lookup import Lookup
from hexloom.sources.workspace import observe

_SMOOTHING = 0.1
_MIN_EXAMPLES = 2
_UNITS_PER_NAT = 1_000_000


def _fit_feature_weights(
    features: DataFrame,
    labelled: DataFrame,
    keys: list[str],
    label_counts: dict[str, int],
) -> DataFrame:
    """Compute the log-probability of absence and the log-odds of presence for each feature and label."""
    feature_counts = (
        features.join(labelled, keys)
        .groupBy("feature")
        .agg(
            F.count("*").alias("examples"),
            *(
                F.count_if(F.col("label") == label).alias(f"count_{i}")
                for i, label in enumerate(label_counts)
            ),
        )
        .where(f"examples >= {_MIN_EXAMPLES}")
    )
    weight_exprs = []
    for i, label_count in enumerate(label_counts.values()):
        probability = f"((count_{i} + {_SMOOTHING}D) / {label_count + 2 * _SMOOTHING}D)"
        weight_exprs.append(
            f"bigint({_UNITS_PER_NAT} * ln(1 - {probability})) AS absent_{i}"
        )
        weight_exprs.append(
            f"bigint({_UNITS_PER_NAT} * ln({probability} / (1 - {probability}))) AS present_{i}"
        )
    return feature_counts.selectExpr("feature", *weight_exprs)


def classify(
    examples: DataFrame, features: DataFrame, keys: Sequence[str], fallback: str
) -> DataFrame:
    """Train on the examples that have a ``label``, and add a ``prediction`` column to all examples.

    ``features`` holds distinct rows of an example's key columns and a ``feature``. Both inputs are
    scanned more than once. Labels must come from a small fixed set; if no example is labelled,
    ``fallback`` is predicted.
    """
    keys = list(keys)
    labelled = examples.where("label IS NOT NULL").select(*keys, "label")
    label_counts = dict(sorted(labelled.groupBy("label").count().collect()))
    if not label_counts:
        return examples.withColumn("prediction", F.lit(fallback))

    indexes = range(len(label_counts))
    weights, absent_totals = observe(
        _fit_feature_weights(features, labelled, keys, label_counts),
        **{f"label_{i}": f"coalesce(sum(absent_{i}), 0)" for i in indexes},
    )
    evidence = (
        Lookup.of(weights)
        .join(features, ["feature"])
        .groupBy(*keys)
        .agg(
            F.expr(
                f"array({', '.join(f'sum(present_{i})' for i in indexes)}) AS evidence"
            )
        )
    )
    biases = [
        round(_UNITS_PER_NAT * log(n)) + absent_totals.get[f"label_{i}"]
        for i, n in enumerate(label_counts.values())
    ]
    scores = f"array({', '.join(f'coalesce(evidence[{i}], 0) + {bias}L' for i, bias in enumerate(biases))})"
    best_index = F.expr(f"int(array_position({scores}, array_max({scores})))")
    return examples.join(evidence, keys, "left").select(
        *examples.columns,
        F.element_at(F.lit(list(label_counts)), best_index).alias("prediction"),
    )
