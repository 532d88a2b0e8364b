"""Shared query parameters and inputs."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hexloom.operators.calls import union_calls
from hexloom.operators.catalog import build_catalog
from hexloom.operators.manifest import build_manifest_from_pairs
from hexloom.operators.registry import parsed_registry, deduplicate_registry
from hexloom.operators.selection import select_contracts
from hexloom.plans.publication import Publication
from hexloom.sources import raw
from hexloom.sources.workspace import new_scratch_path

# Contract address used by the single-contract views.
BUSIEST_TOKEN = "0x2cd0947b6bc9862ae1da09a32f9df35f6b472857"

# Splits the history for jobs that run twice, and serves as the train/test boundary for models.
CUTOFF = datetime(2024, 3, 21, tzinfo=UTC)


class DataFolder:
    """Lazily loads the raw tables in a directory and derives DataFrames from them with default settings."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def registry(self) -> DataFrame:
        """The ABI registry."""
        return raw.REGISTRY.read(self.spark, self.path)

    @cached_property
    def logs(self) -> DataFrame:
        """The raw event logs."""
        return raw.LOGS.read(self.spark, self.path)

    @cached_property
    def transactions(self) -> DataFrame:
        """The top-level calls."""
        return raw.TRANSACTIONS.read(self.spark, self.path)

    @cached_property
    def traces(self) -> DataFrame:
        """The call traces at all depths, with their errors."""
        return raw.TRACES.read(self.spark, self.path)

    @cached_property
    def views(self) -> DataFrame:
        """The warehouse's list of existing views."""
        return raw.VIEW_LIST.read(self.spark, self.path)

    @cached_property
    def requested(self) -> DataFrame:
        """The manually maintained list of contracts to publish, excluding blank lines."""
        return raw.REQUESTED_CONTRACTS.read(self.spark, self.path).where(
            "contract_address != ''"
        )

    @property
    def chain(self) -> raw.Chain:
        """The logs, transactions and traces as a ``Chain``."""
        return raw.Chain(self.logs, self.transactions, self.traces)

    @property
    def calls(self) -> DataFrame:
        """The union of transactions and traces, as calls."""
        return union_calls(self.transactions, self.traces)

    @property
    def pairs(self) -> DataFrame:
        """The registry's deduplicated contract-ABI pairs."""
        return deduplicate_registry(self.registry)

    @property
    def parsed(self) -> DataFrame:
        """All contract-ABI pairs, with their ABIs parsed."""
        return parsed_registry(self.registry)

    @property
    def catalog(self) -> DataFrame:
        """All event and function definitions in the registry."""
        return build_catalog(self.pairs)

    @property
    def selected(self) -> DataFrame:
        """The contract-ABI pairs for active contracts."""
        return select_contracts(self.registry, self.logs)

    @property
    def manifest(self) -> DataFrame:
        """The view manifest for active contracts."""
        return build_manifest_from_pairs(self.selected)


def new_publication(
    spark: SparkSession, manifest: DataFrame | None = None
) -> Publication:
    """Create an empty publication in the shared scratch directory, optionally with a manifest."""
    publication = Publication(spark, new_scratch_path(spark, "publication"))
    if manifest is not None:
        publication.define_anew(manifest)
    return publication
