"""Parse CSV files, stored one per row in `csv_text`, into validated lines and typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from lapsewatch.functions.csv_fields import (
    OK,
    WIDENING_TYPES,
    validate_line,
    narrowest_type,
    split_fields,
    cast_fields,
)
from lapsewatch.schemas import SOURCE_TABLES, TABLES

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def get_source_schema(source_table: str) -> StructType:
    """Return the schema of a source table's CSV files. Columns are matched by position."""
    return TABLES[SOURCE_TABLES[source_table]]


def explode_numbered_lines(
    files_df: DataFrame, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode files into `line` rows with a 1-based `line_no`. An empty file yields one empty line.

    Lines end with CRLF, LF or CR. Normalizing line endings first is twice as fast as a regex split.
    """
    line_feed = lit("\n")
    text = replace(replace("csv_text", lit("\r\n"), line_feed), lit("\r"), line_feed)
    lines = posexplode(split(text, line_feed)).alias("line_no", "line")
    return files_df.select(*keep_cols, lines).withColumn(
        "line_no", col("line_no").cast("long") + 1
    )


def is_data_line() -> Column:
    """Return a predicate matching numbered lines that are neither the header nor empty."""
    return (col("line_no") > 1) & (col("line") != "")


def extract_data_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the non-empty lines after each file's header."""
    return explode_numbered_lines(files_df, keep_cols).filter(is_data_line())


def judged_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return the data lines of the four raw tables, each with its schema validation `status`."""
    source_table = col("source_table")
    line = col("line")
    status_exprs = (
        when(source_table == name, validate_line(line, get_source_schema(name)))
        for name in SOURCE_TABLES
    )
    known_files_df = files_df.filter(source_table.isin(*SOURCE_TABLES))
    return extract_data_lines(known_files_df, [*keep_cols, "source_table"]).withColumn(
        "status", coalesce(*status_exprs)
    )


def parse_valid_rows(
    validated_df: DataFrame, source_table: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse one source table's valid lines into typed rows."""
    valid_df = validated_df.filter(
        (col("source_table") == source_table) & (col("status") == OK)
    )
    return valid_df.withColumn("fields", split_fields("line")).select(
        *keep_cols, *cast_fields(col("fields"), get_source_schema(source_table))
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, unparsed, with `status` renamed to `reason`."""
    return validated_df.filter(col("status") != OK).withColumnRenamed(
        "status", "reason"
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column, per version and table.

    Lines whose field count differs from their header's are ignored.
    """
    table_keys = ["version_no", "source_table"]
    header = regexp_extract("csv_text", rf"\A{BYTE_ORDER_MARK}?+([^\r\n]*)", 1)
    with_header_df = files_df.filter(header != "").withColumn(
        "names", split_fields(header)
    )
    # Keep the header line, with null fields, so a header-only file still reports its columns.
    lines_df = explode_numbered_lines(
        with_header_df, [*table_keys, "names"]
    ).withColumn("fields", when(is_data_line(), split_fields("line")))
    field_count_matches = size("fields") == size("names")
    fields_df = lines_df.select(
        "*", posexplode("names").alias("at", "column_name")
    ).withColumn("field", when(field_count_matches, get("fields", "at")))
    field = col("field")
    widest_type_index = F.max(when(field != "", narrowest_type(field)))
    type_names = lit([data_type.simpleString() for data_type in WIDENING_TYPES])
    return fields_df.groupBy(*table_keys, "column_name").agg(
        coalesce(get(type_names, widest_type_index), lit("string")).alias(
            "inferred_type"
        ),
        count_if(field != "").alias("n_values"),
        count_if(field == "").alias("n_empty"),
    )
