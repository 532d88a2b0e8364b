"""Version views by generation, so that a view can be replaced without modifying stored rows.

Each time a view's history is decoded, its rows are tagged with a new *generation*, and the manifest
records the active one. Rows can therefore be appended incrementally and become visible atomically when the
manifest is written. They are *retired*, also atomically, by the next generation or by the view's removal.
"""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GENERATION_KEY = ["view_name", "generation"]

_DECODING_COLUMNS = ["contract_address", "sig_hash", "inputs_json"]


def new_generation() -> int:
    """Return a random generation ID, unique even across runs that stopped before writing the manifest."""
    return secrets.randbits(63)


def with_generation(views: DataFrame) -> DataFrame:
    """Populate ``generation`` on manifest rows, defaulting to a hash of the view's definition."""
    existing_cols = ["generation"] if "generation" in views.columns else []
    return views.withColumn(
        "generation", F.coalesce(*existing_cols, F.xxhash64(*_DECODING_COLUMNS))
    )


def assign_generation(df: DataFrame, generation: int) -> DataFrame:
    """Set the same ``generation`` on all of the given views or decoded rows."""
    return df.withColumn("generation", F.lit(generation).cast("long"))


def is_maintained_by(views: DataFrame, job: str) -> str:
    """Return a SQL predicate for views backfilled by ``job``, which thus knows exactly which chain rows they hold."""
    return f"kept_by <=> '{job}'" if "kept_by" in views.columns else "false"


def carry_over_generations(
    views: DataFrame, stored_df: DataFrame, generation: int
) -> DataFrame:
    """Reuse the stored generation for views that decode identically, and assign ``generation`` to the rest."""
    key = ["view_name", *_DECODING_COLUMNS]
    value_cols = ["generation", *{"kept_by"}.intersection(stored_df.columns)]
    # Force a sort-merge join: a stored manifest compresses so well that Spark would broadcast even a million views.
    previous_df = with_generation(stored_df).select(*key, *value_cols).hint("merge")
    joined_df = views.drop("generation", "kept_by").join(previous_df, key, "left")
    return joined_df.withColumn(
        "generation", F.coalesce("generation", F.lit(generation))
    )
