"""Ingestion jobs for the provider's advert data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.operators.deliveries import get_latest_records, upsert_load
from worklens.reporting import report
from worklens.settings import AVAILABLE_YEARS
from worklens.sources.advert_csv import read_advert_csv
from worklens.sources.adverts import count_rows_per_year
from worklens.sources.files import join, require_path_under_root
from worklens.sources.schema import ADVERT_SCHEMA, REQUIRED_COLUMNS
from worklens.sources.scratch import new_output_path, temporary_tables
from worklens.sources.stages import YearlyStage
from worklens.sources.versions import VersionedTable, publish_table


def load_csv_adverts(
    spark: SparkSession,
    root: str,
    years: Sequence[int] = AVAILABLE_YEARS,
    output: str | None = None,
) -> DataFrame:
    """Load ``folder_year`` and the required columns for adverts with text from yearly CSV folders.

    Rejected files are listed in ``output/rejected_files``. ``output`` defaults to a new shared
    folder.
    """
    csv_data = read_advert_csv(spark, root, years)
    adverts = csv_data.with_text().select("folder_year", *REQUIRED_COLUMNS)
    _report_rejected_files(
        csv_data.rejected_files, output or new_output_path(spark, "csv-load")
    )
    report("rows loaded", count_rows_per_year(adverts, "folder_year"))
    return adverts


def convert_csv_adverts(
    spark: SparkSession, root: str, output: str, years: Sequence[int] = AVAILABLE_YEARS
) -> DataFrame:
    """Publish all records from yearly CSV folders as one typed table, ``output/adverts``.

    Each rejected file is listed with its missing columns in ``output/rejected_files``.
    """
    csv_data = read_advert_csv(spark, root, years)
    _report_rejected_files(csv_data.rejected_files, output)
    return publish_table(
        csv_data.records.select(*ADVERT_SCHEMA.names), join(output, "adverts")
    )


def _report_rejected_files(rejected_files: DataFrame, output: str) -> None:
    table = VersionedTable(rejected_files.sparkSession, join(output, "rejected_files"))
    table.publish(rejected_files)
    report("rejected files", table.summary())


def apply_load(load_df: DataFrame, load_name: str, output: str) -> DataFrame:
    """Upsert an incremental load of adverts into ``output/current`` and return that table.

    The table is partitioned by posting month, and only partitions that gain or lose a row are
    rewritten. Rows with a null ``job_id`` cannot be merged and are quarantined in
    ``output/without_id/<load_name>``, so reapplying a load under the same name is idempotent.
    """
    spark = load_df.sparkSession
    quarantine_table = VersionedTable(spark, join(output, "without_id", load_name))
    require_path_under_root(spark, quarantine_table.path, join(output, "without_id"))
    quarantine_version = quarantine_table.publish(
        load_df.filter(F.col("job_id").isNull())
    )

    table = YearlyStage(spark, join(output, "current"), unit="month")
    rewritten_partitions = {}
    with temporary_tables(spark):
        if not table.stored():
            rewritten_partitions = table.replace(
                get_latest_records(load_df).hint("rebalance", "month")
            )
        elif (merged := upsert_load(table.read(), load_df)).months:
            rewritten_partitions = table.replace(merged.rows, merged.months)
    metrics = {
        "current_adverts": sum(partition.rows for partition in table.stored().values()),
        "months_rewritten": list(rewritten_partitions),
        "set_aside": quarantine_version.rows_written,
    }
    report(f"load {load_name}", metrics)
    return table.read().drop("month")
