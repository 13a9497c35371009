"""Commands for running reports and inspecting stored tables."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.evaluation import queries as evaluation
from lapsewatch.features import queries as features
from lapsewatch.insights import queries as insights
from lapsewatch.modeling import queries as modeling
from lapsewatch.plans.outputs import store
from lapsewatch.quality import queries as quality
from lapsewatch.sources.tables import Table, read_current_table
from lapsewatch.versioning import queries as versioning

REPORTS = {
    name: query
    for module in (evaluation, features, insights, modeling, quality, versioning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def report(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> DataFrame:
    """Run a report, show its first rows and optionally write it to OUTPUT/<name>."""
    report_df = REPORTS[name](spark, source)
    return store(report_df, f"{output}/{name}") if output else report_df


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the first rows of a stored table."""
    return read_current_table(spark, table)


def export(spark: SparkSession, table: str, output: str) -> None:
    """Export a stored table's current rows to a new directory as plain Parquet."""
    read_current_table(spark, table).write.parquet(output)


def folders(spark: SparkSession, table: str) -> str:
    """List a stored table's current directories and the unused ones that can be deleted."""
    stored_table = Table(spark, table)
    paths_by_status = {
        "current": stored_table.current_folders(),
        "unused": stored_table.unused_folders(),
    }
    return "\n".join(
        f"{status}\t{path}"
        for status, paths in paths_by_status.items()
        for path in paths
    )


COMMANDS = (report, show, export, folders)
