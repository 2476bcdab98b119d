"""Data quality reports on the input and on rows the pipeline would drop, miss or double-count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.codes import section_of_occupation, soc4_digits, soc4_prefix
from worklens.functions.dates import in_years, month_number
from worklens.operators.chunks import ADVERT_KEY, count_scores_at_least
from worklens.operators.extraction import Extractor
from worklens.operators.vocabulary import ANY_ANCHOR, EVERYWHERE
from worklens.reporting import ObservedMetrics
from worklens.settings import AVAILABLE_YEARS

# The run ID of a monthly delivery: run-YYYY-MM.
_RUN_ID_PATTERN = r"\Arun-([0-9]{4})-(0[1-9]|1[0-2])\z"


def with_row_counts(packed: DataFrame) -> ObservedMetrics:
    """Attach the row count metrics for ``compute_coverage``, collected during term counting."""
    unparseable = F.count_if(soc4_digits(F.col("soc_2020")).isNull())
    return ObservedMetrics(
        packed, total_rows=F.count("*"), unparseable_rows=unparseable
    )


def compute_coverage(metrics: ObservedMetrics, totals: Mapping[str, int]) -> DataFrame:
    """Return a single row counting packed rows with unparseable codes and adverts with a signal.

    ``totals`` must be computed from ``metrics.rows``; see ``worklens.operators.vocabulary``.
    """
    valid_counts = {
        "valid_adverts": totals[EVERYWHERE],
        "valid_anchor_adverts": totals[ANY_ANCHOR],
    }
    counts = metrics.rows.sparkSession.range(0, 1, numPartitions=1).select(
        *(
            F.lit(n).cast("long").alias(name)
            for name, n in (metrics.figures() | valid_counts).items()
        )
    )
    # Use decimal division so that exact halves round up.
    coverage_pct = F.try_divide(
        F.col("valid_adverts").cast("decimal(15,0)") * 100, "total_rows"
    )
    return counts.withColumn(
        "coverage_pct", F.zeroifnull(F.round(coverage_pct, 2).cast("double"))
    )


def compute_text_stage_counts(
    adverts: DataFrame, extractor: Extractor, min_sim: float
) -> DataFrame:
    """Count each text stage's inputs and outputs per year, with a grand total under a null year."""
    count_cols = ["loaded_rows", "chunks", "feature_rows", "data_chunks"]
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    counts_by_job = (
        extractor.extract(adverts, ADVERT_KEY)
        .groupBy(*ADVERT_KEY)
        .agg(
            F.count("*").alias("loaded_rows"),
            F.sum(F.array_size("sim_scores")).alias("chunks"),
            F.sum(count_scores_at_least("sim_scores", min_sim)).alias("data_chunks"),
        )
        .withColumn("feature_rows", (F.col("data_chunks") > 0).cast("long"))
        .withColumn("year", F.explode(F.array(F.year("date"), F.lit(None))))
        .groupBy("year", "job_id")
        .agg(*sum_exprs)
    )
    grand_total_placeholder = adverts.sparkSession.range(1).drop("id")
    return (
        counts_by_job.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("year")
        .agg(*sum_exprs, F.count_if(F.col("chunks") > 0).alias("adverts_with_chunks"))
        .select(
            "year",
            "loaded_rows",
            "chunks",
            "adverts_with_chunks",
            "feature_rows",
            F.try_divide("data_chunks", "feature_rows").alias("mean_data_chunks"),
        )
    )


def profile_codes(adverts: DataFrame) -> DataFrame:
    """Return each raw occupation code with its row count and the result of each parsing rule."""
    code = F.col("soc_2020")
    parsed_cols = {
        "soc4_prefix": soc4_prefix(code),
        "soc4_digits": soc4_digits(code),
        "section": section_of_occupation(code),
    }
    return (
        adverts.groupBy(code).agg(F.count("*").alias("n_rows")).withColumns(parsed_cols)
    )


def profile_delivery_quality(
    adverts: DataFrame,
    years: Sequence[int] = AVAILABLE_YEARS,
    late_after_months: int = 2,
) -> DataFrame:
    """Count invalid, late-arriving and duplicate rows, and resent IDs, per delivery (``run_id``).

    Rows are pre-aggregated by delivery and ID, so even a heavily skewed ID contributes at most
    one row per delivery to the window that finds its first delivery.
    """
    advert_date = F.col("date")
    run_id = F.col("run_id")
    job_id = F.col("job_id")
    has_valid_date = F.coalesce(in_years(advert_date, years), F.lit(False))
    delivery_month = month_number(
        *(F.regexp_extract(run_id, _RUN_ID_PATTERN, n).try_cast("int") for n in (1, 2))
    )
    delay_months = delivery_month - month_number(
        F.year(advert_date), F.month(advert_date)
    )
    checks = {
        "n_rows": F.lit(True),
        "bad_date": ~has_valid_date,
        "no_job_id": job_id.isNull(),
        "no_soc4": soc4_digits(F.col("soc_2020")).isNull(),
        "empty_text": F.zeroifnull(F.octet_length("full_text")) == 0,
        "late_rows": has_valid_date & (delay_months >= late_after_months),
    }
    duplicate_count = F.when(job_id.isNotNull(), F.col("n_rows") - 1).otherwise(0)
    return (
        adverts.groupBy(run_id, job_id)
        .agg(*(F.count_if(condition).alias(name) for name, condition in checks.items()))
        .withColumn("first_run", F.min(run_id).over(Window.partitionBy(job_id)))
        .groupBy(run_id)
        .agg(
            *(F.sum(name).alias(name) for name in checks),
            F.sum(duplicate_count).alias("repeated_rows"),
            F.count_if(job_id.isNotNull() & (run_id > F.col("first_run"))).alias(
                "resent_ids"
            ),
        )
    )
