"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows if a job fails mid-write. Instead, each write adds new
subfolders (*pieces*) and commits them by listing them in a small numbered version file. Nothing is
ever deleted, so readers of older versions are unaffected. A table supports one writer at a time.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexloom.sources.folders import Folder
from hexloom.sources.workspace import PARQUET_OPTIONS, NO_SUCCESS_MARKER_OPTIONS

_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class _TableVersion:
    partition_by: str | None
    number: int = 0
    schema: dict | None = None
    pieces: dict[str, list[str]] = field(
        default_factory=dict
    )  # data subfolders by partition, oldest first
    notes: dict = field(default_factory=dict)
    disjoint: list[str] = field(
        default_factory=list
    )  # partitions known to have no duplicate keys across pieces


def _version_file_path(version_number: int) -> str:
    return f"versions/{version_number:012d}.json"


def _find_latest_version(folder: Folder) -> _TableVersion | None:
    """Find the latest version by binary search, since streaming creates too many version files to list."""
    upper_bound = 1
    while folder.has(_version_file_path(upper_bound)):
        upper_bound *= 2
    latest = bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not folder.has(_version_file_path(number)),
    )
    return (
        _TableVersion(**json.loads(folder.read_text(_version_file_path(latest))))
        if latest
        else None
    )


class StoredTable:
    """A versioned Parquet table stored in a folder.

    ``partition_by`` is an integer SQL expression, fixed when the table is created. Files are
    sorted by ``sort_by`` to enable data skipping with Parquet statistics.

    With ``merge``, the table has one row per key, and the key must determine the partition.
    ``merge`` reduces rows with the same key to one and must be commutative and associative.
    """

    PIECES_PER_REWRITE = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
        parquet_options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._sort_by = sort_by
        self._merge = merge
        self._options = (
            PARQUET_OPTIONS | NO_SUCCESS_MARKER_OPTIONS | (parquet_options or {})
        )
        self._version = _find_latest_version(self._folder) or _TableVersion(
            partition_by
        )
        self.after_commit: Callable[[], None] = lambda: None

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return self._version.schema is not None

    @property
    def version(self) -> int:
        """The current version number, incremented on every commit."""
        return self._version.number

    @property
    def notes(self) -> dict:
        """Metadata that writers committed with their rows, such as source offsets."""
        return dict(self._version.notes)

    @property
    def partition(self) -> str:
        """The SQL expression that computes a row's partition value."""
        return f"bigint({self._version.partition_by or 0})"

    @property
    def partitions(self) -> list[int]:
        """The partitions that contain data."""
        return list(map(int, self._version.pieces))

    def reload(self) -> None:
        """Load the latest version if another writer has committed."""
        if self._folder.has(_version_file_path(self.version + 1)):
            self._version = _find_latest_version(self._folder)
            self.after_commit()

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the table or the given partitions, merging on read where needed."""
        partitions = self.partitions if partitions is None else list(partitions)
        overlapping = self._overlapping() if self._merge else set()
        to_merge = [
            partition for partition in partitions if str(partition) in overlapping
        ]
        disjoint_df = self.read_unmerged(
            partition for partition in partitions if str(partition) not in overlapping
        )
        return (
            disjoint_df.unionByName(self._merge(self.read_unmerged(to_merge)))
            if to_merge
            else disjoint_df
        )

    def read_unmerged(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read rows as written. This avoids a shuffle but may return duplicate keys."""
        return self._scan(self._pieces(partitions))

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values of ``rows``."""
        partitions_df = rows.selectExpr(self.partition).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def overwrite(self, rows: DataFrame, **notes) -> DataFrame:
        """Replace all rows and metadata, and return the new table contents."""
        self._swap(self._pieces(), rows, notes)
        return self.read()

    def append(
        self,
        rows: DataFrame,
        replacing: Iterable[int] = (),
        has_new_keys: bool = False,
        **notes,
    ) -> None:
        """Append rows and metadata, overwriting the partitions in ``replacing`` in the same commit.

        Table columns missing from ``rows`` are filled with nulls. Compaction is size-tiered, so the
        number of times a row is rewritten grows only logarithmically with the table size.
        Set ``has_new_keys`` only if all keys are unique and not yet stored; it lets readers skip the merge.
        """
        if self.exists and not set(rows.columns).issuperset(self._schema().names):
            rows = self._scan([]).unionByName(rows, allowMissingColumns=True)
        affected = self._swap(
            self._pieces(replacing), rows, self.notes | notes, has_new_keys
        )
        self._combine(
            [
                tier
                for pieces in self._pieces(affected)
                for tier in self._crowds_of_like_size(pieces)
            ]
        )

    def compact(self) -> None:
        """Compact each partition into a single piece, so that reads need no merge."""
        self._combine([pieces for pieces in self._pieces() if len(pieces) > 1])

    def record(self, **notes) -> None:
        """Commit a metadata-only update."""
        self._commit(notes=self.notes | notes)

    def folders_in_use(self) -> list[str]:
        """Return the current version's data folders. A retention policy may expire the rest of ``data``."""
        return self._paths(self._pieces())

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return StructType.fromJson(self._version.schema)

    def _pieces(self, partitions: Iterable[int] | None = None) -> list[list[str]]:
        pieces = self._version.pieces
        return [
            pieces[key]
            for key in (pieces if partitions is None else map(str, partitions))
            if key in pieces
        ]

    def _overlapping(self) -> set[str]:
        return {
            key for key, paths in self._version.pieces.items() if len(paths) > 1
        }.difference(self._version.disjoint)

    def _paths(self, groups: list[list[str]]) -> list[str]:
        return [f"{self._folder.path}/{piece}" for pieces in groups for piece in pieces]

    def _scan(self, groups: list[list[str]]) -> DataFrame:
        return self.spark.read.schema(self._schema()).parquet(*self._paths(groups))

    def _crowds_of_like_size(self, pieces: list[str]) -> list[list[str]]:
        size_tiers = {}
        for piece in pieces if len(pieces) >= self.PIECES_PER_REWRITE else []:
            size_tiers.setdefault(
                int(math.log(self._folder.size(piece) + 1, self.PIECES_PER_REWRITE)), []
            ).append(piece)
        return [
            tier for tier in size_tiers.values() if len(tier) >= self.PIECES_PER_REWRITE
        ]

    def _combine(self, groups: list[list[str]]) -> None:
        if groups:
            df = self._scan(groups)
            compacted_df = (
                self._merge(df).selectExpr(*df.columns) if self._merge else df
            )
            self._swap(groups, compacted_df, self.notes, adds_no_overlap=True)

    def _swap(
        self,
        groups: list[list[str]],
        rows: DataFrame,
        notes: dict,
        adds_no_overlap: bool = False,
    ) -> list[str]:
        """Atomically replace the given pieces with ``rows`` and return the partitions written."""
        removed = {piece for pieces in groups for piece in pieces}
        added = self._write_pieces(rows)
        active = {
            key: [piece for piece in paths if piece not in removed]
            for key, paths in self._version.pieces.items()
        }
        for key, piece in added.items():
            active.setdefault(key, []).append(piece)
        pieces = {key: paths for key, paths in active.items() if paths}
        overlapping = self._overlapping().union(() if adds_no_overlap else added)
        disjoint = [
            key
            for key, paths in pieces.items()
            if len(paths) > 1 and key not in overlapping
        ]
        self._commit(
            schema=rows.schema.jsonValue(),
            pieces=pieces,
            notes=notes,
            disjoint=disjoint,
        )
        return list(added)

    def _write_pieces(self, rows: DataFrame) -> dict[str, str]:
        subfolder = f"data/{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{subfolder}"
        if self._version.partition_by is None:
            sorted_df = (
                rows.sortWithinPartitions(*self._sort_by) if self._sort_by else rows
            )
            sorted_df.write.options(**self._options).parquet(path)
            return {"0": subfolder}
        partitioned_df = rows.selectExpr(
            "*", f"{self.partition} AS {_PARTITION_COLUMN}"
        )
        if self._sort_by:
            # Rebalancing coalesces small partitions into one task and splits skewed ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", F.col(_PARTITION_COLUMN))
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self._sort_by
        )
        sorted_df.write.options(**self._options).partitionBy(_PARTITION_COLUMN).parquet(
            path
        )
        partition_dirs = [
            name
            for name in self._folder.names(subfolder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.partition("=")[2]: f"{subfolder}/{name}" for name in partition_dirs
        }

    def _commit(self, **changes) -> None:
        version = replace(self._version, number=self._version.number + 1, **changes)
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._version = version
        self.after_commit()
