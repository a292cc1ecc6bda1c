"""Mutable tables stored as versioned directories of plain Parquet, merged on read.

Parquet has no MERGE, a job cannot overwrite its own input, and rewriting a large table for every small
batch is too expensive. Each write therefore creates a new numbered version directory, and reads merge them::

    tickets/00000001-full-<label>-<attempt>/      full snapshot of the table
    tickets/00000002-changes-<label>-<attempt>/   delta of appended or upserted rows
    tickets/00000002-folded-<label>-<attempt>/    all deltas so far, compacted to one row per key

A version is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial write. A write
whose label is already committed is skipped, which makes batch replays idempotent. Unless a table is ``expiring``,
nothing is deleted and a DataFrame stays valid after later writes. Full compaction buckets the table by its
keys, so that merging later deltas shuffles only the deltas.
"""

import json
import re
import uuid
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ticketlake.functions.columns import quoted
from ticketlake.operators.execution import estimate_size_bytes, measure_size_bytes
from ticketlake.operators.merge import latest_per_key
from ticketlake.schema import TABLE_SCHEMAS, TICKET_KEY, TICKET_SCHEMA
from ticketlake.sources.buckets import read_bucketed, write_bucketed
from ticketlake.sources.folders import HadoopPath, escape_glob
from ticketlake.sources.records import JSON_OPTIONS

# Incrementally updated tables compact their deltas after this many writes to keep reads fast.
WRITES_PER_FOLD = 100

# Automatic compaction rewrites the whole table only once the deltas reach this fraction of its size.
REWRITE_THRESHOLD = 0.1

# A single task receives and sorts a whole bucket, so this is its uncompressed size, not its file size.
BUCKET_BYTES = 128 << 20

# For the same version number, each kind supersedes the kinds listed before it.
_VERSION_KINDS = ("changes", "folded", "full")
_VERSION_FOLDER_PATTERN = re.compile(
    r"(\d{8,})-(changes|folded|full)-([\w.-]+)-[0-9a-f]{8}"
)
_ORIGIN_METADATA_FILE = "_origin"
_KEYS_METADATA_FILE = "_keys"
_BUCKETS_METADATA_FILE = "_buckets"
_DEFAULT_LABEL = "unlabelled"


class _Version(NamedTuple):
    """A committed write; ``kind`` is an index into ``_VERSION_KINDS``."""

    number: int
    kind: int
    label: str
    path: str


class StoredTable:
    """A versioned table in a directory. With ``keys`` it holds one row per non-null key; without, it is append-only.

    The key columns are persisted on the first upsert. Pass ``schema`` if the table may be read before its
    first write. With ``compact_after``, deltas are compacted once that many have accumulated. Only one job
    may write at a time.

    Set ``expiring`` only if the writer is the table's sole reader. Each automatic compaction then deletes the versions
    that this instance wrote and an earlier compaction superseded, so a running stream retains at most two generations.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        compact_after: int | None = None,
        expiring: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.compact_after = compact_after
        self.expiring = expiring
        self._folder = HadoopPath(spark, self.path)
        self._written: set[str] = set()
        self._finished: dict[str, _Version] = {}
        self._companions: dict[str, StoredTable] = {}
        self.keys = (
            json.loads(self._folder.read_note(_KEYS_METADATA_FILE))
            if self._folder.holds(_KEYS_METADATA_FILE)
            else list(keys)
        )
        if keys and list(keys) != self.keys:
            raise ValueError(
                f"{self.path} is keyed on {self.keys}, not on {list(keys)}"
            )

    def companion(self, name: str, schema: str | None = None) -> "StoredTable":
        """Return an append-only side table, such as the quarantine, stored in the subdirectory ``name``."""
        if name not in self._companions:
            self._companions[name] = StoredTable(
                self.spark, f"{self.path}/{name}", schema=schema
            )
        return self._companions[name]

    def start_from(self, source_path: str) -> Self:
        """Register existing files as the initial snapshot of a new table. They are read in place, not copied."""
        if self.exists():
            raise FileExistsError(f"{self.path} already has contents")
        self._folder.write_note(
            _ORIGIN_METADATA_FILE, HadoopPath(self.spark, str(source_path)).absolute()
        )
        return self

    def exists(self) -> bool:
        """Return whether the table has an initial snapshot or a committed write."""
        return any(self._live_paths())

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first, skipping unlabelled writes."""
        return [
            version.label
            for version in self._versions()
            if version.label != _DEFAULT_LABEL
        ]

    def read(self) -> DataFrame:
        """Return the current rows, merging the deltas into the base snapshot."""
        base_paths, delta_paths = self._live_paths()
        if not (self.keys and delta_paths):
            return self._load(base_paths + delta_paths, self.schema)
        deltas_df = self._changes(delta_paths)
        latest_df = (
            deltas_df
            if len(delta_paths) == 1
            else latest_per_key(deltas_df, self.keys, ["_version"])
        )
        upserts_df = latest_df.where("NOT _deleted").drop("_version", "_deleted")
        if not base_paths:
            return upserts_df
        return upserts_df.unionByName(
            self._base(*base_paths).join(
                deltas_df.select(*self.keys), self.keys, "left_anti"
            )
        )

    def read_unmerged(self) -> DataFrame:
        """Return current and superseded rows as a plain scan that allows full predicate pushdown.

        Use this when the table's own columns identify the latest row for each key.
        """
        base_paths, delta_paths = self._live_paths()
        return self._load(base_paths + delta_paths, self.schema).drop(
            "_version", "_deleted"
        )

    def read_batch(self, label: str) -> DataFrame:
        """Return the rows appended by the write with the given label."""
        return self._load(
            [version.path for version in self._versions() if version.label == label],
            self.schema,
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read all committed appends as a stream."""
        reader = self.spark.readStream.options(
            **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
        )
        return reader.load(
            f"{escape_glob(self.path)}/[0-9]*-changes-*", self.file_format, self.schema
        )

    def seed(self, df: DataFrame, sizing_df: DataFrame) -> Self:
        """Initialize the table unless it exists, bucketed by key with a bucket count based on ``sizing_df``."""
        if not self.exists():
            self._write(
                self._aligned(df),
                "full",
                1,
                None,
                _compute_bucket_count(measure_size_bytes(sizing_df)),
            )
        return self

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table's contents with ``df``."""
        self._write(self._aligned(df), "full", self._last_number() + 1, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; upsert into it instead")
        self._write(self._aligned(df), "changes", self._last_number() + 1, label)

    def upsert(
        self, df: DataFrame, label: str | None = None, deleted: Column | None = None
    ) -> None:
        """Insert or replace whole rows by key. ``df`` must have one row per key.

        Rows for which ``deleted`` is true are written as tombstones that delete their key.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; append to it instead")
        if not self._folder.holds(_KEYS_METADATA_FILE):
            self._folder.write_note(_KEYS_METADATA_FILE, json.dumps(self.keys))
        version_number = self._last_number() + 1
        is_deleted = lit(False) if deleted is None else deleted.eqNullSafe(True)
        metadata_cols = lit(version_number).cast("long").alias(
            "_version"
        ), is_deleted.alias("_deleted")
        self._write(self._aligned(df, *metadata_cols), "changes", version_number, label)

    def compact(self, cluster_by: Sequence[str] = ()) -> None:
        """Compact the table into a new full snapshot, so that reads have no deltas to merge.

        A keyed table is bucketed by its keys. With ``cluster_by``, rows are sorted by those columns instead to
        enable file skipping; an append-only table defaults to sorting by its first column. The snapshot takes the
        version number of the last delta it is guaranteed to include, so a stream can keep writing concurrently.
        """
        version_number = self._last_number()
        df = self.read()
        if self.keys and not cluster_by:
            self._write(
                df,
                "full",
                version_number,
                None,
                _compute_bucket_count(measure_size_bytes(self.read_unmerged())),
            )
        else:
            sort_cols = [
                quoted(name) for name in [*cluster_by, *self.keys] or df.columns[:1]
            ]
            self._write(
                df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
                "full",
                version_number,
                None,
            )

    def has_changes(self) -> bool:
        """Return whether any deltas were written since the last full snapshot."""
        return bool(self._live_paths()[1])

    def superseded(self) -> list[str]:
        """Return the version directories that reads no longer need, for a retention policy to expire.

        Replays are detected by directory name, so retain any whose batch a stopped job may still replay.
        """
        live_paths = {path for paths in self._live_paths() for path in paths}
        return [
            version.path
            for version in self._versions()
            if version.path not in live_paths
        ]

    def _versions(self) -> list[_Version]:
        for name in self._folder.names():
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if (
                match
                and name not in self._finished
                and self._folder.holds(f"{name}/_SUCCESS")
            ):
                self._finished[name] = _Version(
                    int(match[1]),
                    _VERSION_KINDS.index(match[2]),
                    match[3],
                    f"{self.path}/{name}",
                )
        return sorted(self._finished.values())

    def _last_number(self) -> int:
        return max((version.number for version in self._versions()), default=0)

    def _live_paths(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest full snapshot, if any, and of the deltas written since."""
        base_paths = (
            [self._folder.read_note(_ORIGIN_METADATA_FILE)]
            if self._folder.holds(_ORIGIN_METADATA_FILE)
            else []
        )
        delta_paths = []
        for version in self._versions():
            if _VERSION_KINDS[version.kind] != "changes":
                delta_paths = []
            if _VERSION_KINDS[version.kind] == "full":
                base_paths = [version.path]
            else:
                delta_paths.append(version.path)
        return base_paths, delta_paths

    def _base(self, path: str) -> DataFrame:
        df = self._load([path], self.schema)
        folder = HadoopPath(self.spark, path)
        if not folder.holds(_BUCKETS_METADATA_FILE):
            return df
        n_buckets = int(folder.read_note(_BUCKETS_METADATA_FILE))
        return read_bucketed(
            self.spark, folder.absolute(), df.schema, self.keys, n_buckets
        )

    def _changes(self, paths: list[str]) -> DataFrame:
        schema = self.schema and StructType(list(self.schema)).add(
            "_version", "long"
        ).add("_deleted", "boolean")
        return self._load(paths, schema)

    def _fold(self) -> None:
        """Compact only the deltas, or the whole table if the deltas are large or the base is not yet bucketed."""
        base_paths, delta_paths = self._live_paths()
        if base_paths and HadoopPath(self.spark, *base_paths).holds(
            _BUCKETS_METADATA_FILE
        ):
            deltas_df = self._changes(delta_paths)
            if estimate_size_bytes(deltas_df) < REWRITE_THRESHOLD * estimate_size_bytes(
                self._load(base_paths, self.schema)
            ):
                self._write(
                    latest_per_key(deltas_df, self.keys, ["_version"]),
                    "folded",
                    self._last_number(),
                    None,
                )
                return
        self.compact()

    def _aligned(self, df: DataFrame, *metadata_cols: Column) -> DataFrame:
        self.schema = self.schema or df.schema
        return df.select(*map(quoted, self.schema.names), *metadata_cols)

    def _load(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if paths:
            return self.spark.read.load(
                [escape_glob(path) for path in paths], self.file_format, schema
            )
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return (
            self.spark.range(1)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .where("false")
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version_number: int,
        label: str | None,
        n_buckets: int = 0,
    ) -> None:
        if label in self.labels():
            return
        name = f"{version_number:08d}-{kind}-{label or _DEFAULT_LABEL}-{uuid.uuid4().hex[:8]}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.file_format == "json":
            options |= JSON_OPTIONS
        # The catalog treats a path with characters such as [ as a glob, so such tables are not bucketed.
        if n_buckets and escape_glob(folder := self._folder.absolute()) == folder:
            write_bucketed(df, f"{folder}/{name}", self.keys, n_buckets, **options)
            self._folder.write_note(f"{name}/{_BUCKETS_METADATA_FILE}", str(n_buckets))
        elif kind == "changes" and not self.keys:
            # Streaming readers ignore _SUCCESS, so stage the append and rename it once it is complete.
            df.write.save(f"{self.path}/draft-{name}", self.file_format, **options)
            self._folder.rename(f"draft-{name}", name)
        else:
            df.write.save(f"{self.path}/{name}", self.file_format, **options)
        self._written.add(name)
        if (
            kind == "changes"
            and self.compact_after
            and len(self._live_paths()[1]) >= self.compact_after
        ):
            if self.expiring:
                self._expire()
            self._fold()

    def _expire(self) -> None:
        superseded_paths = set(self.superseded())
        for name in [
            name for name in self._written if f"{self.path}/{name}" in superseded_paths
        ]:
            self._folder.remove(name)
            self._written.remove(name)
            del self._finished[name]


def _compute_bucket_count(size_bytes: int) -> int:
    """Return the bucket count for a data size, capped at Spark's default limit of 100,000."""
    return min(max(ceil(size_bytes / BUCKET_BYTES), 8), 100_000)


def ticket_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the ticket table at ``path``."""
    return StoredTable(
        spark, path, [TICKET_KEY], TICKET_SCHEMA, compact_after=WRITES_PER_FOLD
    )


def open_queue_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the edit queue table at ``path``."""
    return StoredTable(
        spark, path, ["id"], TABLE_SCHEMAS["edit_queue"], compact_after=WRITES_PER_FOLD
    )
