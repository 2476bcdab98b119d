"""Raking to correct the allocation for industries under-represented in online adverts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.operators.sectors import with_weights

_RAKED_SCHEMA = "year int, sic_code string, target_jobs double, raked_jobs double, total_data_share double"


def rake_to_census(
    occupations: DataFrame, weights: DataFrame, iterations: int = 20
) -> DataFrame:
    """Rake each year's allocation to the census industry mix, preserving occupation totals.

    Uses iterative proportional fitting (Deming and Stephan, 1940). Regardless of advert volume,
    a year has at most 10,000 four-digit codes x 11 groups as cells, so each year is fitted in a
    single task, avoiding two shuffles per iteration.
    """
    sector_workers = F.sum("n_sic").over(Window.partitionBy("sic_code"))
    cells = with_weights(
        occupations, weights.withColumn("sector_workers", sector_workers)
    ).select(
        "year",
        "soc4",
        "sic_code",
        "total_jobs",
        "total_data_share",
        "weight",
        "sector_workers",
    )

    def fit_year(pdf: pd.DataFrame) -> pd.DataFrame:
        weight_matrix = pdf.pivot(
            index="soc4", columns="sic_code", values="weight"
        ).fillna(0.0)
        per_occupation = pdf.groupby("soc4").first().loc[weight_matrix.index]
        occupation_totals = per_occupation["total_jobs"].to_numpy(float)
        workers = (
            pdf.groupby("sic_code")["sector_workers"]
            .first()
            .loc[weight_matrix.columns]
            .to_numpy(float)
        )

        fitted = weight_matrix.to_numpy() * occupation_totals[:, np.newaxis]
        sector_targets = fitted.sum() * workers / workers.sum()
        for _ in range(iterations):
            fitted *= sector_targets / fitted.sum(axis=0)
            fitted *= (occupation_totals / fitted.sum(axis=1))[:, np.newaxis]

        raked_jobs = fitted.sum(axis=0)
        return pd.DataFrame(
            {
                "year": pdf["year"].iloc[0],
                "sic_code": weight_matrix.columns,
                "target_jobs": sector_targets,
                "raked_jobs": raked_jobs,
                "total_data_share": per_occupation["total_data_share"].to_numpy()
                @ fitted
                / raked_jobs,
            }
        )

    return cells.groupBy("year").applyInPandas(fit_year, _RAKED_SCHEMA)
