"""Binary file I/O with one row per file: read directories, parse file contents and write named files."""

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from ticketlake.functions.dates import utc_wall_clock
from ticketlake.operators.execution import checkpoint
from ticketlake.sources.folders import HadoopPath
from ticketlake.sources.tables import stream_files

# Matches path separators, control characters and the names "", "." and "..". Hadoop also rejects colons.
_INVALID_NAME_PATTERN = r"[\x00-\x1f/\\]|\A\.{0,2}\Z"
MAX_NAME_BYTES = 255

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory's files as rows of ``file_name``, ``modified_at`` (UTC) and ``content``.

    Spark processes each file name once and skips hidden and empty files.
    """
    name = substring_index("path", "/", -1)
    modified_at = utc_wall_clock("modificationTime")
    files_df = stream_files(
        spark, folder, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
    )
    return files_df.select(
        name.alias("file_name"), modified_at.alias("modified_at"), "content"
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``modified_at`` (UTC) for all files in a directory, including those Spark skips."""
    folder = HadoopPath(spark, folder).absolute()

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_file_system(folder)
        entries = [
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if entry.is_file
        ]
        modified_times = pa.array(
            [entry.mtime_ns // 1000 for entry in entries], pa.timestamp("us")
        )
        names = pa.array([entry.base_name for entry in entries], pa.string())
        yield pa.record_batch({"file_name": names, "modified_at": modified_times})

    return spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_name string, modified_at timestamp_ntz"
    )


def with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of each listed file, read on the executors. Files deleted since the listing are skipped."""
    folder = HadoopPath(listing_df.sparkSession, folder).absolute()

    def read_file(name: bytes) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_file_system(folder)
        with suppress(FileNotFoundError), filesystem.open_input_file(
            f"{root}/{name.decode()}"
        ) as file:
            yield pa.record_batch({"content": [file.read()]})

    return explode_content(
        listing_df.withColumn("content", col("file_name").cast("binary")),
        read_file,
        "content binary",
    )


def explode_content(
    files_df: DataFrame,
    parse: Callable[[bytes], Iterable[pa.RecordBatch]],
    fields_ddl: str,
) -> DataFrame:
    """Explode ``content`` into the rows returned by ``parse``, whose schema is given by ``fields_ddl``.

    The ``content`` column is replaced, and the other columns are repeated on each output row.
    """
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(fields_ddl)])

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                for parsed in parse(content.as_py() or b""):
                    repeated = [
                        pa.repeat(batch[field.name][index], parsed.num_rows)
                        for field in passthrough_fields
                    ]
                    yield pa.record_batch([*repeated, *parsed.columns], schema.names)

    return files_df.mapInArrow(parse_batches, schema)


def stored_name(name: str, folder: str) -> str:
    """Return the name if it is valid on the target file system, otherwise a sanitized name with a hash suffix.

    Names come from emails and client lists, so they are untrusted and could allow path traversal.
    """
    invalid_pattern = (
        _INVALID_NAME_PATTERN
        if folder.startswith(("file:", "/"))
        else f"{_INVALID_NAME_PATTERN}|:"
    )
    if not re.search(invalid_pattern, name) and len(name.encode()) <= MAX_NAME_BYTES:
        return name
    sanitized = PurePosixPath(re.sub(invalid_pattern, "-", name).lstrip("."))
    return f"{sanitized.stem[:40]}~{name_digest(name)}{sanitized.suffix[:10]}"


def name_digest(name: str) -> str:
    """Return a short hash that prevents collisions between names differing in case, accents or unsafe characters."""
    return hashlib.sha256(name.encode()).hexdigest()[:24]


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory for ``new_file`` and return its fully qualified path for use on executors."""
    location = HadoopPath(spark, folder)
    location.make_folder()
    return location.absolute()


def resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?)?(.*)", folder, re.DOTALL
    ).groups("")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing in a shared directory from inside a task.

    Writes to a hidden temporary file and renames it on success, so failed or retried tasks expose no partial output.
    """
    filesystem, root = resolve_file_system(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{root}/{stored_name(name, folder)}")


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to a file in the directory, directly from the executors.

    Returns each ``file_name`` with the ``stored_name`` it was written under.
    """
    folder = prepare_folder(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["file_name"].to_pylist()
            for name, content in zip(names, batch["content"]):
                with new_file(folder, name) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch(
                {
                    "file_name": names,
                    "stored_name": [stored_name(name, folder) for name in names],
                }
            )

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_batches, "file_name string, stored_name string"
    )
    return checkpoint(written_df)
