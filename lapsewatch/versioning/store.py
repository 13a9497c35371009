"""Content-addressed storage for dataset versions: plain files named by MD5, plus a manifest."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count_if,
    lit,
    md5,
    octet_length,
    substr,
    substring,
)

from lapsewatch.schemas import LONG, TEXT, schema_of
from lapsewatch.session import materialize, scratch_table
from lapsewatch.sources.csv_files import source_table_from_path
from lapsewatch.sources.folders import (
    Folder,
    create_file_atomically,
    is_file,
    map_records,
    compute_md5,
    read_chunks,
    spread,
)
from lapsewatch.sources.tables import Table

MANIFEST_COLUMNS = ("version_no", "source_table", "file_path", "n_bytes", "digest")
_HASHED_FILE_SCHEMA = schema_of(
    file_path=TEXT, location=TEXT, n_bytes=LONG, digest=TEXT
)


def get_latest_version(files_df: DataFrame) -> int | None:
    """Return the highest version among files or manifest entries, or None if there are none."""
    return files_df.agg(F.max("version_no")).first()[0]


def build_manifest(files_df: DataFrame) -> DataFrame:
    """Build a manifest with each file's version, table, path, size in bytes and MD5 `digest`."""
    return files_df.select(
        "file_id",
        "version_no",
        "source_table",
        "file_path",
        octet_length("csv_text").cast("long").alias("n_bytes"),
        md5("csv_text").alias("digest"),
    )


def object_path(digest: Column | str = "digest") -> Column:
    """Return the relative object path for a digest, e.g. `ab/cdef` for `abcdef`."""
    return concat(substring(digest, 1, 2), lit("/"), substr(digest, lit(3)))


def hash_files(listing_df: DataFrame) -> DataFrame:
    """Add each listed file's MD5 `digest`. Every file is read once, in chunks."""

    def add_digest(records: Iterator[dict]) -> Iterator[dict]:
        return (
            {**file, "digest": compute_md5(read_chunks(file["location"]))}
            for file in records
        )

    return materialize(map_records(spread(listing_df), add_digest, _HASHED_FILE_SCHEMA))


def _read_verified_chunks(location: str, expected_digest: str) -> Iterator[bytes]:
    if not is_file(location):
        raise FileNotFoundError(
            f"{location}, the content with the digest {expected_digest}, is missing"
        )
    hasher = hashlib.md5(usedforsecurity=False)
    for chunk in read_chunks(location):
        hasher.update(chunk)
        yield chunk
    if hasher.hexdigest() != expected_digest:
        raise ValueError(f"{location} does not match its digest {expected_digest}")


def _copy_files(sources_df: DataFrame, target: Column) -> None:
    """Atomically copy each `location` to its target, only if its content matches the `digest`."""

    def copy_partition(records: Iterator[dict]) -> Iterator[dict]:
        for file in records:
            create_file_atomically(
                file["target"], _read_verified_chunks(file["location"], file["digest"])
            )
            yield file

    map_records(
        spread(sources_df.withColumn("target", target)),
        copy_partition,
        schema_of(target=TEXT),
    ).count()


class DatasetStore:
    """Stores every version of the raw files, deduplicated by content.

    Objects are written before the manifest, so a listed file can always be resolved. Adds are
    idempotent: only missing files are stored, and a path already in a version is never changed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.objects = Folder(spark, f"{location}/objects")
        self.manifest = Table(spark, f"{location}/manifest")
        self.retired = Table(spark, f"{location}/retired")

    def add_folder(self, folder: Folder, version: int) -> None:
        """Store all files in a folder as one version, regardless of their size or name."""
        version_cols = {
            "version_no": lit(version),
            "source_table": source_table_from_path("file_path"),
        }
        entries_df = hash_files(
            self._unlisted(folder.listing().withColumns(version_cols))
        )
        deduplicated_df = entries_df.groupBy("digest").agg(
            F.min("location").alias("location")
        )
        _copy_files(deduplicated_df, self.objects.location_of(object_path()))
        self._list(entries_df.withColumns(version_cols))

    def add_texts(self, files_df: DataFrame) -> None:
        """Store files provided as `dataset_files` rows."""
        entries_df = scratch_table(
            self._unlisted(build_manifest(files_df)), "new-files"
        )
        deduplicated_df = entries_df.groupBy("digest").agg(
            F.min("file_id").alias("file_id")
        )
        # The file list must be the join's build or broadcast side, never the file contents.
        selected_df = files_df.join(deduplicated_df, "file_id", "left_semi")
        objects_df = selected_df.withColumn("file_path", object_path(md5("csv_text")))
        self.objects.write(objects_df, "csv_text")
        self._list(entries_df)

    def files_of(self, version: int | None) -> DataFrame:
        """Return one version's manifest with each object's `location`. No objects are read."""
        entries_df = self.manifest.read().filter(col("version_no") == version)
        return entries_df.withColumn(
            "location", self.objects.location_of(object_path())
        )

    def check_out(self, version: int, target: Folder) -> None:
        """Copy a version's files into an empty folder. Fails on a missing or corrupt object."""
        if not target.is_empty():
            raise FileExistsError(f"{target.location} is not empty")
        _copy_files(self.files_of(version), target.location_of(col("file_path")))

    def retire_all_but(self, n_retained: int) -> None:
        """Remove all but the latest `n_retained` versions from the manifest. Objects are untouched.

        Entries are recorded as retired first, so an interrupted run leaves no object untracked.
        """
        if n_retained < 1:
            raise ValueError("at least one version must be kept")
        manifest_df = self.manifest.read()
        version = col("version_no")
        latest_versions = (
            manifest_df.select(version)
            .distinct()
            .orderBy(version.desc())
            .take(n_retained + 1)
        )
        if len(latest_versions) > n_retained:
            is_expired = version <= latest_versions[-1].version_no
            retired_df = (
                self.retired.read() if self.retired.exists() else manifest_df.limit(0)
            )
            self.retired.append(manifest_df.filter(is_expired).subtract(retired_df))
            self.manifest.replace(manifest_df.filter(~is_expired))

    def object_use(self) -> DataFrame:
        """Return each object's size, last version, reference count (`kept_files`) and `location`.

        `can_be_freed` marks unreferenced objects. It is only valid while no version is being added.
        """
        entries_df = self.manifest.read().withColumn("is_kept", lit(True))
        if self.retired.exists():
            entries_df = entries_df.union(
                self.retired.read().withColumn("is_kept", lit(False))
            )
        usage_df = entries_df.groupBy("digest").agg(
            F.max("n_bytes").alias("n_bytes"),
            F.max("version_no").alias("last_version"),
            count_if("is_kept").alias("kept_files"),
            bool_and(~col("is_kept")).alias("can_be_freed"),
        )
        return usage_df.withColumn("location", self.objects.location_of(object_path()))

    def _unlisted(self, entries_df: DataFrame) -> DataFrame:
        if not self.manifest.exists():
            return entries_df
        return entries_df.join(
            self.manifest.read(), ["version_no", "file_path"], "left_anti"
        )

    def _list(self, entries_df: DataFrame) -> None:
        if not (self.manifest.exists() and entries_df.isEmpty()):
            self.manifest.append(entries_df.select(*MANIFEST_COLUMNS))
