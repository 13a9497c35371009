"""Distributed listing, reading and writing of plain files of any size and name.

Spark's built-in sources skip empty files and names that start with a dot or an underscore, and
load a whole binary file into a single value. Here a file is represented by a row with its
`location`, and tasks only ever stream its bytes in chunks.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.functions.numbers import to_column
from lapsewatch.operators.ordering import (
    SLICE_ID_COLUMN,
    sort_in_balanced_slices,
    sum_preceding,
)
from lapsewatch.operators.reshape import names_to_df, union_all
from lapsewatch.schemas import BOOLEAN, LONG, TEXT, schema_of
from lapsewatch.session import materialize
from lapsewatch.sources import files

CHUNK_BYTES = 4 << 20
# Maximum bytes of file content that one task sorts and writes, excluding its last part.
SLICE_BYTES = 32 << 20
_LISTING_SCHEMA = schema_of(location=TEXT, n_bytes=LONG, is_file=BOOLEAN)
_PIECE_SCHEMA = schema_of(location=TEXT, piece_no=LONG, piece=TEXT, n_bytes=LONG)
_WRITTEN_FILE_SCHEMA = schema_of(location=TEXT)
_UNSAFE_PATH_PATTERN = r"(\A|/)(\.\.?)?(/|\z)"


def _open(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path, for use on executors."""
    if location.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", location)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads. Safe to call on executors."""
    fs, path = _open(location)
    return fs.open_input_file(path)


def is_file(location: str) -> bool:
    """Return whether a file exists at `location`. Safe to call on executors."""
    fs, path = _open(location)
    return fs.get_file_info(path).is_file


def read_chunks(location: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks."""
    with open_file(location) as file:
        yield from iter(partial(file.read, min(file.size(), CHUNK_BYTES)), b"")


def compute_md5(chunks: Iterable[bytes]) -> str:
    """Return the MD5 hex digest of the concatenated chunks."""
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def create_file_atomically(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically. Do nothing if it already exists."""
    fs, path = _open(location)
    if fs.get_file_info(path).is_file:
        return
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    stream = fs.open_output_stream(temp_path)
    try:
        with stream:
            stream.writelines(chunks)
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def map_records(
    rows: DataFrame,
    work: Callable[[Iterator[dict]], Iterator[dict]],
    schema: StructType,
    batch_rows: int = 1024,
) -> DataFrame:
    """Apply `work` to each partition's rows as dictionaries. Intended for per-row file I/O."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = work(_iter_records(batches))
        while records := list(islice(results, batch_rows)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores, as Spark cannot tell that these small rows are expensive."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return session settings tuned for reading many small files.

    By default, Spark lists each file of a batch in its own task and reads only 32 files per task.
    """
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "64k",
    }


def _list_children(folders: Iterator[dict]) -> Iterator[dict]:
    for folder in folders:
        fs, path = _open(folder["location"])
        for child in fs.get_file_info(FileSelector(path)):
            location = f"{folder['location']}/{child.base_name}"
            yield {
                "location": location,
                "n_bytes": child.size,
                "is_file": child.is_file,
            }


def _write_parts(parts: Iterator[dict]) -> Iterator[dict]:
    for location, file_parts in groupby(parts, itemgetter("location")):
        create_file_atomically(location, map(itemgetter("content"), file_parts))
        yield {"location": location}


def _write_pieces(drafts: str, parts: Iterator[dict]) -> Iterator[dict]:
    """Write one staged piece per file and slice. Unique names keep task attempts from colliding."""
    for (location, slice_id), file_parts in groupby(
        parts, itemgetter("location", SLICE_ID_COLUMN)
    ):
        piece_location = f"{drafts}/{uuid.uuid4().hex}"
        fs, path = _open(piece_location)
        with fs.open_output_stream(path) as stream:
            n_bytes = sum(stream.write(part["content"]) for part in file_parts)
        yield {
            "location": location,
            "piece_no": slice_id,
            "piece": piece_location,
            "n_bytes": n_bytes,
        }


def _writes_at_offsets(location: str) -> bool:
    """Return whether tasks can write to one file concurrently; HDFS and object stores forbid it."""
    return location.startswith("file:")


def _copy_pieces_to_offsets(pieces: Iterator[dict]) -> Iterator[dict]:
    """Copy each piece to its offset in the staging file. This is idempotent."""
    for piece in pieces:
        _, path = _open(piece["draft"])
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as staging_file:
            staging_file.seek(piece["offset"])
            staging_file.writelines(read_chunks(piece["piece"]))
        yield piece


def _publish_drafts(drafts: Iterator[dict]) -> Iterator[dict]:
    for staged_file in drafts:
        fs, path = _open(staged_file["location"])
        if not fs.get_file_info(path).is_file:
            fs.create_dir(path.rpartition("/")[0])
            fs.move(_open(staged_file["draft"])[1], path)
        yield staged_file


def _concatenate_pieces(pieces: Iterator[dict]) -> Iterator[dict]:
    for location, file_pieces in groupby(pieces, itemgetter("location")):
        create_file_atomically(
            location,
            (chunk for piece in file_pieces for chunk in read_chunks(piece["piece"])),
        )
        yield {"location": location}


def _assemble_files(pieces: DataFrame, drafts: str) -> int:
    """Merge the pieces into files and return the file count. Only piece metadata is shuffled."""
    if not _writes_at_offsets(drafts):
        num_partitions = pieces.sparkSession.sparkContext.defaultParallelism
        sorted_pieces = pieces.repartition(
            num_partitions, "location"
        ).sortWithinPartitions("location", "piece_no")
        return map_records(
            sorted_pieces, _concatenate_pieces, _WRITTEN_FILE_SCHEMA
        ).count()
    pieces_with_offsets = pieces.withColumns(
        {
            "draft": concat(lit(f"{drafts}/"), sha2("location", 256)),
            "offset": sum_preceding(
                "n_bytes", Window.partitionBy("location").orderBy("piece_no")
            ),
        }
    )
    map_records(
        spread(pieces_with_offsets), _copy_pieces_to_offsets, _WRITTEN_FILE_SCHEMA
    ).count()
    staged_files = pieces_with_offsets.select("location", "draft").distinct()
    return map_records(staged_files, _publish_drafts, _WRITTEN_FILE_SCHEMA).count()


class Folder:
    """A directory whose files are identified by their relative `file_path`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = files.qualify_path(spark, location)

    def location_of(self, file_path: Column) -> Column:
        """Resolve a relative path to its full location. Path traversal fails the job."""
        unsafe_path_error = raise_error(
            concat(file_path, lit(" is no path within a folder"))
        )
        full_path = concat(lit(f"{self.location}/"), file_path)
        return when(file_path.rlike(_UNSAFE_PATH_PATTERN), unsafe_path_error).otherwise(
            full_path
        )

    def path_of(self, location: Column | str) -> Column:
        """Convert a full location to a relative path; the inverse of `location_of`."""
        return substr(location, lit(len(self.location) + 2))

    def create(self) -> "Folder":
        """Create the directory if it does not exist, and return `self`."""
        files.make_folder(self.spark, self.location)
        return self

    def is_empty(self) -> bool:
        """Return whether the directory is missing or empty."""
        return not files.list_names(self.spark, self.location)

    def listing(self) -> DataFrame:
        """List every file's `file_path`, `location` and `n_bytes`, scanning each level in parallel."""
        folders = names_to_df(self.spark, "location", [self.location])
        levels = []
        while not folders.isEmpty():
            levels.append(
                materialize(
                    map_records(spread(folders), _list_children, _LISTING_SCHEMA)
                )
            )
            folders = levels[-1].where("NOT is_file")
        files_df = union_all(levels).where("is_file")
        return files_df.select(
            self.path_of("location").alias("file_path"), "location", "n_bytes"
        )

    def write(
        self, rows: DataFrame, content: Column | str, order: Iterable[str] = ()
    ) -> int:
        """Write each `file_path` that does not exist yet, and return the total number of paths.

        With `order`, a file is the concatenated content of all its rows and can be any size: the
        ordered rows are split into slices by byte size, which tasks sort and write as pieces in
        parallel. A file becomes visible only after all its pieces are merged.
        """
        self.create()
        location = self.location_of(col("file_path")).alias("location")
        content_bytes = to_column(content).cast("binary").alias("content")
        if not order:
            return map_records(
                rows.select(location, content_bytes), _write_parts, _WRITTEN_FILE_SCHEMA
            ).count()
        n_bytes = length(content_bytes) + octet_length("file_path")
        sliced_df = sort_in_balanced_slices(
            rows, ["file_path", *order], n_bytes, SLICE_BYTES
        )
        parts = sliced_df.select(location, content_bytes, SLICE_ID_COLUMN)
        with self._drafts() as staging_dir:
            pieces = materialize(
                map_records(parts, partial(_write_pieces, staging_dir), _PIECE_SCHEMA)
            )
            return _assemble_files(pieces, staging_dir)

    @contextmanager
    def _drafts(self) -> Iterator[str]:
        """Create a hidden staging directory for a single write, and delete it on exit."""
        staging_dir = f"{self.location}/.{uuid.uuid4().hex}.draft"
        fs, path = _open(staging_dir)
        fs.create_dir(path)
        try:
            yield staging_dir
        finally:
            fs.delete_dir(path)
