"""Load the four raw tables from CSV files of any size, accepting or quarantining each data line.

Files are read in parallel in line-aligned blocks, and every block carries its file's header.
Each file can therefore have its own column order, which is resolved without shuffling any lines.
"""

import operator
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import StructType

from lapsewatch.functions.csv_fields import (
    BAD_VALUE,
    FIELD_COUNT,
    OK,
    WIDENING_TYPES,
    is_castable,
    validate_line,
    narrowest_type,
    split_fields,
    split_quoted_fields,
    cast_fields,
)
from lapsewatch.operators.reshape import union_all
from lapsewatch.schemas import SOURCE_TABLES, TABLES, TEXT, schema_of
from lapsewatch.session import scratch_table
from lapsewatch.sources.folders import CHUNK_BYTES, map_records, open_file, spread
from lapsewatch.sources.raw import RawTables

# Columns required by the feature job, and the CSV header names that differ from the column names.
REQUIRED_COLUMNS = {
    "train": ("msno", "is_churn"),
    "members": ("msno", "bd", "gender"),
    "transactions": (
        "msno",
        "transaction_date",
        "payment_plan_days",
        "actual_amount_paid",
    ),
    "user_logs": ("msno", "log_date", "num_985", "num_100", "num_unq", "total_secs"),
}
CSV_HEADER_NAMES = {"log_date": "date"}

_LINE_END = re.compile(b"[\r\n]")
_PROBE_BYTES = 4096

Schemas = Mapping[str, StructType]


def source_table_from_path(file_path: Column | str) -> Column:
    """Extract the source table from a path such as `train.csv` or `user_logs/march.csv`.

    Returns null if no table matches, or if a file or directory name starts with a dot or an
    underscore.
    """
    pattern = rf"\A({'|'.join(SOURCE_TABLES)})(\.csv|(/[^/._][^/]*)+)\z"
    return nullif(regexp_extract(file_path, pattern, 1), lit(""))


def _find_line_end(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line ending at or after `offset`, or the file size."""
    for start in range(offset, file.size(), _PROBE_BYTES):
        if match := _LINE_END.search(file.read_at(_PROBE_BYTES, start)):
            return start + match.start()
    return file.size()


def _read_blocks(listing: DataFrame, block_bytes: int) -> DataFrame:
    """Read source files as one row of `header` and data `lines` per block of about `block_bytes`."""

    def read_splits(splits: Iterator[dict]) -> Iterator[dict]:
        for split in splits:
            with open_file(split["location"]) as file:
                offsets = (0, split["start"], split["start"] + block_bytes)
                header_end, start, stop = (
                    _find_line_end(file, offset) for offset in offsets
                )
                header, lines = file.read_at(header_end, 0), file.read_at(
                    stop - start, start
                )
            yield {
                **split,
                "header": header.decode("utf-8-sig", "replace"),
                "lines": lines.replace(b"\r", b"\n").decode("utf-8", "replace"),
            }

    start_offsets = F.expr(f"sequence(0L, n_bytes - 1, {block_bytes}L)")
    source_files = listing.filter(
        col("source_table").isin(*SOURCE_TABLES) & (col("n_bytes") > 0)
    )
    schema = schema_of(file_path=TEXT, source_table=TEXT, header=TEXT, lines=TEXT)
    return map_records(
        spread(source_files.withColumn("start", explode(start_offsets))),
        read_splits,
        schema,
        4,
    )


def _explode_data_lines(blocks: DataFrame) -> DataFrame:
    lines = blocks.withColumn("line", explode(F.split("lines", "\n")))
    return lines.filter("line <> ''").drop("header", "lines")


def _case_by_table(exprs: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("source_table") == name, expr) for name, expr in exprs.items())
    )


def _parse_required_fields(blocks: DataFrame) -> DataFrame:
    """Parse each `line` into its required `fields`; null if its field count differs from the header's."""
    header_names = col("titles")

    def get_column_index(name: str) -> Column:
        header_name = CSV_HEADER_NAMES.get(name, name)
        occurs_once = (
            size(header_names) - size(array_remove(header_names, header_name)) == 1
        )
        error_message = format_string(
            f"the header of %s must name '{header_name}' exactly once", "file_path"
        )
        return when(
            occurs_once, array_position(header_names, header_name) - 1
        ).otherwise(raise_error(error_message))

    column_indices = {
        table: array(*map(get_column_index, names))
        for table, names in REQUIRED_COLUMNS.items()
    }
    indexed_blocks = blocks.withColumn(
        "titles", split_quoted_fields(lower("header"))
    ).withColumns(
        {
            "places": _case_by_table(column_indices).cast("array<int>"),
            "width": size(header_names),
        }
    )
    max_fields = max(map(len, REQUIRED_COLUMNS.values()))
    required_fields = array(
        *(get("fields", get("places", i)) for i in range(max_fields))
    )
    return (
        _explode_data_lines(indexed_blocks)
        .withColumn("fields", split_quoted_fields(col("line")))
        .withColumn("fields", when(size("fields") == col("width"), required_fields))
    )


def _widen_numeric_types(lines: DataFrame, declared_schemas: Schemas) -> Schemas:
    """Return the schemas with each numeric column set to the narrowest type that fits its values."""
    fields = lines.select("source_table", posexplode("fields").alias("at", "field"))
    field_types = fields.withColumn("kind", narrowest_type(col("field")))
    numeric_fields = field_types.filter(col("kind") < WIDENING_TYPES.index(TEXT))
    type_ranks = {
        row[:2]: row[2]
        for row in numeric_fields.groupBy("source_table", "at").max("kind").collect()
    }

    def infer_type(table: str, index: int, declared_type):
        return (
            WIDENING_TYPES[type_ranks[table, index]]
            if declared_type != TEXT and (table, index) in type_ranks
            else declared_type
        )

    return {
        table: schema_of(
            **{c.name: infer_type(table, i, c.dataType) for i, c in enumerate(schema)}
        )
        for table, schema in declared_schemas.items()
    }


def _field_validation_status(schema: StructType) -> Column:
    fields = col("fields")
    field_checks = (
        (fields[i] == "") | is_castable(fields[i], c.dataType)
        for i, c in enumerate(schema)
    )
    all_valid = reduce(operator.and_, field_checks)
    return when(fields.isNull(), FIELD_COUNT).when(all_valid, OK).otherwise(BAD_VALUE)


@dataclass(frozen=True)
class CsvLoad:
    """The result of a CSV load: each data line is validated once, then typed or rejected.

    `listing` holds each file's `file_path`, `location`, `n_bytes` and `source_table`.
    """

    listing: DataFrame
    lines: DataFrame

    @classmethod
    def by_name(
        cls,
        listing: DataFrame,
        infer_types: bool = False,
        block_bytes: int = CHUNK_BYTES,
    ) -> "CsvLoad":
        """Load the `REQUIRED_COLUMNS` by case-insensitive header name; fields may be quoted.

        Other columns are not validated. A missing or duplicate required header fails the job.
        `infer_types` costs an extra pass and accepts numbers that do not fit the declared types.
        """
        lines = _parse_required_fields(_read_blocks(listing, block_bytes))
        schemas = {
            table: StructType([TABLES[SOURCE_TABLES[table]][name] for name in names])
            for table, names in REQUIRED_COLUMNS.items()
        }
        if infer_types:
            schemas = _widen_numeric_types(lines, schemas)
        status = _case_by_table(
            {
                table: _field_validation_status(schema)
                for table, schema in schemas.items()
            }
        )
        return cls._typed(listing, lines.withColumn("status", status), schemas)

    @classmethod
    def by_position(
        cls, listing: DataFrame, block_bytes: int = CHUNK_BYTES
    ) -> "CsvLoad":
        """Load files that contain all of their table's columns in schema order, ignoring headers."""
        line = col("line")
        schemas = {t: TABLES[name] for t, name in SOURCE_TABLES.items()}
        status = _case_by_table(
            {table: validate_line(line, schema) for table, schema in schemas.items()}
        )
        lines = _explode_data_lines(_read_blocks(listing, block_bytes))
        validated_df = lines.withColumns(
            {"status": status, "fields": split_fields(line)}
        )
        return cls._typed(listing, validated_df, schemas)

    @classmethod
    def _typed(
        cls, listing: DataFrame, validated_df: DataFrame, schemas: Schemas
    ) -> "CsvLoad":
        """Materialize valid lines as typed values, keeping the raw text only for invalid lines."""
        is_valid = col("status") == OK
        source = col("source_table")
        typed_structs = {
            name: F.struct(*cast_fields(col("fields"), schemas[name]))
            for name in schemas
        }
        table_cols = (
            when(is_valid & (source == name), struct).alias(name)
            for name, struct in typed_structs.items()
        )
        rejected_line = when(~is_valid, col("line")).alias("line")
        parsed_df = validated_df.select(
            "file_path", "status", rejected_line, *table_cols, source
        )
        return cls(listing, scratch_table(parsed_df, "csv-rows"))

    def tables(self) -> RawTables:
        """Return the accepted lines as the four raw tables."""
        valid_df = self.lines.filter(col("status") == OK)
        return RawTables(
            **{
                name: valid_df.filter(col("source_table") == source).select(
                    f"{source}.*"
                )
                for source, name in SOURCE_TABLES.items()
            }
        )

    def rejected(self) -> DataFrame:
        """Return the full text of each rejected line with its file and rejection `reason`."""
        rejected_df = self.lines.filter(col("status") != OK)
        return rejected_df.select(
            "file_path", "source_table", "line", col("status").alias("reason")
        )

    def report(self) -> DataFrame:
        """Count accepted and quarantined lines per listed file; files with no table are not read."""
        is_valid = col("status") == OK
        return (
            union_all([self.lines, self.listing])
            .groupBy("file_path", "source_table")
            .agg(
                count_if(is_valid).alias("accepted_lines"),
                count_if(~is_valid).alias("quarantined_lines"),
            )
        )
