"""File-level and row-level diffs between dataset versions.

Files are compared by SHA-256 digests computed during the scan, so their contents are not shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from lapsewatch.functions.hashing import md5_to_long
from lapsewatch.functions.numbers import sum_or_zero
from lapsewatch.operators.skew import lookup_join, repartition_small_input
from lapsewatch.session import materialize, scratch_table
from lapsewatch.versioning.lines import (
    extract_data_lines,
    is_data_line,
    explode_numbered_lines,
)

FINGERPRINT_DIGITS = 15


def _signed_version_files(files_df: DataFrame) -> DataFrame:
    """Emit each file with `sign` 1 for its own version and -1 for the next version."""
    versions = sorted(
        row.version_no for row in files_df.select("version_no").distinct().collect()
    )
    version = col("version_no")
    version_array = lit(versions).cast("array<int>")
    next_version = get(
        version_array, array_position(version_array, version).cast("int")
    )
    signed_versions = array(
        struct(version.alias("version_no"), lit(1).alias("sign")),
        struct(next_version.alias("version_no"), lit(-1).alias("sign")),
    )
    hashed_df = files_df.withColumns(
        {
            "digest": sha2("csv_text", 256),
            "n_bytes": octet_length("csv_text").cast("long"),
        }
    )
    return hashed_df.select(
        "file_id",
        "source_table",
        "file_path",
        "digest",
        "n_bytes",
        inline(signed_versions),
    ).filter(version > get(version_array, 0))


def diff_files(files_df: DataFrame) -> DataFrame:
    """Return the paths added, removed or modified in each version; `is_move` flags renames."""

    def get_file_metadata(sign: int) -> Column:
        return F.max(when(col("sign") == sign, struct("digest", "n_bytes")))

    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("modified")
    )
    changes_df = materialize(
        _signed_version_files(files_df)
        .groupBy("version_no", "file_path")
        .agg(get_file_metadata(-1).alias("old"), get_file_metadata(1).alias("new"))
        .filter("NOT old.digest <=> new.digest")
        .select(
            "version_no",
            "file_path",
            change_kind.alias("change_kind"),
            col("old.n_bytes").alias("old_bytes"),
            col("new.n_bytes").alias("new_bytes"),
            coalesce("new.digest", "old.digest").alias("digest"),
        )
    )
    change_kind = col("change_kind")
    move_flags_df = changes_df.groupBy("version_no", "digest").agg(
        (bool_or(change_kind == "added") & bool_or(change_kind == "removed")).alias(
            "moved"
        )
    )
    return lookup_join(changes_df, move_flags_df, ["version_no", "digest"]).select(
        *changes_df.drop("digest").columns,
        (col("moved") & (change_kind != "modified")).alias("is_move")
    )


def diff_rows(files_df: DataFrame) -> DataFrame:
    """Count the lines added and removed in each version, by table and user.

    Files whose contents occur equally often in both versions cancel out by digest, so only changed
    files are split into lines and shuffled.
    """
    table_keys = ["version_no", "source_table"]
    net_count = F.sum("sign").alias("sign")
    changed_files_df = (
        _signed_version_files(files_df)
        .groupBy(*table_keys, "digest")
        .agg(F.min("file_id").alias("file_id"), net_count)
        .filter("sign != 0")
        .drop("digest")
    )
    contents_df = repartition_small_input(files_df.select("file_id", "csv_text"))
    changed_contents_df = contents_df.join(
        scratch_table(changed_files_df, "changed-files"), "file_id"
    )
    sign = col("sign")
    return (
        extract_data_lines(changed_contents_df, [*table_keys, "sign"])
        .groupBy(*table_keys, "line")
        .agg(net_count)
        .filter("sign != 0")
        .groupBy(*table_keys, substring_index("line", ",", 1).alias("msno"))
        .agg(
            sum_or_zero(when(sign > 0, sign)).alias("lines_added"),
            sum_or_zero(when(sign < 0, -sign)).alias("lines_removed"),
        )
    )


def fingerprint_tables(files_df: DataFrame) -> DataFrame:
    """Compute a checksum per table and version, independent of line order and file boundaries."""
    table_keys = ["version_no", "source_table"]
    line_hash = when(is_data_line(), md5_to_long("line", FINGERPRINT_DIGITS)).cast(
        "decimal(28,0)"
    )
    return (
        explode_numbered_lines(files_df, table_keys)
        .groupBy(*table_keys)
        .agg(
            count_if(is_data_line()).alias("n_lines"),
            (sum_or_zero(line_hash) % 16**FINGERPRINT_DIGITS)
            .cast("long")
            .alias("fingerprint"),
        )
    )
