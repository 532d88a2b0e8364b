"""Predict transaction failure using only the transaction's own columns.

The failure probability is the base rate multiplied by one factor each for the input shape, the
contract and the function. Each factor is the ratio of observed failures to those predicted by the
preceding factors, shrunk towards 1 for small samples. Fitting a factor takes one aggregation,
regardless of the number of contracts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.text import (
    SELECTOR_LENGTH,
    WORD_DIGITS,
    has_selector,
    is_hex,
    selector,
)
from hexloom.operators.lookup import Lookup

# Pseudo-count per feature, in fitting order: the failures needed to move a factor halfway from 1 to its raw ratio.
_SHRINKAGE = {"shape": 2, "to_address": 1, "selector": 10}

_ARGUMENT_DIGITS = f"(octet_length(input) - {SELECTOR_LENGTH})"
_SHAPE_EXPR = f"""IF({is_hex("input")} AND {_ARGUMENT_DIGITS} % 8 = 0,
    int(log2({_ARGUMENT_DIGITS} DIV {WORD_DIGITS} + 1)), -1)"""
_INPUT_DIGEST_EXPR = "unhex(sha2(input, 256)) AS input_digest"


def extract_transaction_features(transactions: DataFrame) -> DataFrame:
    """Extract model features for each distinct transaction that calls a function."""
    calls = transactions.where(f"to_address IS NOT NULL AND {has_selector('input')}")
    return calls.selectExpr(
        "hash AS txn_hash",
        "block_timestamp",
        "to_address",
        f"{selector('input')} AS selector",
        f"{_SHAPE_EXPR} AS shape",
        _INPUT_DIGEST_EXPR,
    ).distinct()


def label_transactions(transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """Label transactions whose top-level call was traced; ``failed`` is true if all matching traces failed."""
    join_keys = ["txn_hash", "to_address", "input_digest"]
    outcomes = (
        traces.selectExpr(
            "transaction_hash AS txn_hash", "to_address", _INPUT_DIGEST_EXPR, "error"
        )
        .groupBy(*join_keys)
        .agg(F.expr("bool_and(error IS NOT NULL) AS failed"))
    )
    return extract_transaction_features(transactions).join(outcomes, join_keys)


@dataclass(frozen=True)
class FailureModel:
    """Multiplicative model with a base failure rate and a factor lookup table per feature."""

    base_rate: float
    factors: dict[str, Lookup]

    @classmethod
    def fit(cls, examples: DataFrame) -> "FailureModel":
        """Fit the model on labelled transactions, which are scanned once per factor."""
        model = cls(
            examples.selectExpr("(count_if(failed) + 1) / (count(*) + 2)").first()[0],
            {},
        )
        for feature, shrinkage in _SHRINKAGE.items():
            # Sum as decimals so the result is independent of row order.
            expected_failures = (
                "double(sum(CAST(failure_probability AS DECIMAL(18, 9))))"
            )
            factor_expr = f"(count_if(failed) + {shrinkage}) / ({expected_failures} + {shrinkage}) AS {feature}_factor"
            lookup = Lookup.of(
                model.predict(examples).groupBy(feature).agg(F.expr(factor_expr))
            )
            model = cls(model.base_rate, model.factors | {feature: lookup})
        return model

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``failure_probability`` column. Unseen feature values default to a factor of 1."""
        df, terms = features, [f"{self.base_rate!r}D"]
        for feature, lookup in self.factors.items():
            df = lookup.join(df, [feature], "left")
            terms.append(f"coalesce({feature}_factor, 1)")
        return df.selectExpr(
            *features.columns, f"least({' * '.join(terms)}, 1) AS failure_probability"
        )
