"""Audit and chart tables for manually reviewing a run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.numbers import percent
from worklens.operators.audit import AuditedTable, build_audit_rows
from worklens.operators.intensity import compute_yearly_trend
from worklens.operators.league_tables import leading_occupations
from worklens.operators.ranking import desc_rounded
from worklens.operators.reshaping import unpivot_categories, pivot_by_year
from worklens.operators.valuation import compute_economy_totals
from worklens.plans.run import JobRun
from worklens.settings import AUDIT_YEAR
from worklens.sources.versions import publish_table, utc_now
from worklens.sources.years import union_all


def write_audit(
    path: str,
    *,
    vocabulary: DataFrame | None,
    weights: DataFrame,
    occupations: DataFrame,
    sectors: DataFrame,
    valuation: DataFrame,
    minimums: Sequence[int] = (),
    year: int = AUDIT_YEAR,
) -> DataFrame:
    """Publish the first rows of each result table with an ``audited_at`` timestamp.

    The occupation and sector summaries are filtered to ``year``. If ``minimums`` is given, a full
    audit is written for each minimum advert count, labelled by ``min_adverts``.
    """

    def build_audit(terms: DataFrame | None, predicate: Column) -> DataFrame:
        year_predicate = predicate & (F.col("year") == year)
        tables = {
            "vocabulary": AuditedTable(
                terms, ["noun_chunk"], [desc_rounded("relative_share")]
            ),
            "weights": AuditedTable(weights, ["soc4", "sic_code"]),
            "occupations": AuditedTable(
                occupations.filter(year_predicate), ["year", "soc4"]
            ),
            "sectors": AuditedTable(
                sectors.filter(year_predicate), ["year", "sic_code"]
            ),
            "valuation": AuditedTable(
                valuation.filter(predicate), ["year", "sic_code"]
            ),
        }
        return build_audit_rows(tables)

    def audit_minimum(min_adverts: int) -> DataFrame:
        terms = vocabulary.filter(F.col("global_count") >= min_adverts)
        df = build_audit(terms, F.col("min_adverts") == min_adverts)
        return df.select(F.lit(min_adverts).alias("min_adverts"), "*")

    df = (
        union_all(map(audit_minimum, minimums))
        if minimums
        else build_audit(vocabulary, F.lit(True))
    )
    return publish_table(df.withColumn("audited_at", F.lit(utc_now())), path)


def publish_charts(
    run: JobRun,
    occupations: DataFrame,
    valuation: DataFrame,
    investment_columns: Mapping[str, Column],
    **extra_charts: DataFrame,
) -> None:
    """Publish one table per chart under ``charts``, for use with any plotting tool.

    ``valuation`` contains the sector rows that have national accounts data, and
    ``investment_columns`` maps each scenario to its investment expression over those rows.
    """
    heatmap_metrics = {
        "total_data_share": F.col("total_data_share"),
        "any_data_intensive_jobs": F.col("total_jobs")
        * F.col("total_data_share")
        / 100,
    }
    for scenario, amount in investment_columns.items():
        heatmap_metrics[f"share_of_gva_{scenario.lower()}"] = percent(
            amount, "gva_basic_prices"
        )
    sectors = valuation.withColumns(heatmap_metrics)
    id_columns = ("ranking", "year", "position", "soc4")
    charts = {
        "intensity_trend": compute_yearly_trend(
            {"occupations": occupations, "valued_sectors": sectors}
        ),
        "leading_occupations": unpivot_categories(
            leading_occupations(occupations), id_columns
        ),
        "economy_series": compute_economy_totals(valuation, investment_columns),
        "sector_series": compute_economy_totals(
            valuation, investment_columns, by=("year", "sic_code")
        ),
        "sector_heat_maps": pivot_by_year(sectors, list(heatmap_metrics), run.years),
    }
    for name, df in (charts | extra_charts).items():
        run.publish(f"charts/{name}", df)
