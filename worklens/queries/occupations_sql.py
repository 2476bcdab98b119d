"""DuckDB SQL equivalents of the queries in ``occupations``."""

from worklens.queries.text_sql import chunk_features_sql, extraction_ctes
from worklens.queries.vocabulary_sql import (
    POLISHED_VOCABULARY,
    build_terms_per_advert_sql,
)
from worklens.settings import BROAD_ANCHORS, STRICT_ANCHORS, Anchors


def flags_sql(adverts: str, intensive_predicate: str, anchors: Anchors) -> str:
    """Build SQL that adds the three category flags and ``any_data_intensive`` to ``adverts``."""
    category_columns = ", ".join(
        f"coalesce({intensive_predicate} AND soc4 IN {list(soc_codes)}, false)::INTEGER AS {category}"
        for category, soc_codes in anchors.items()
    )
    return f"SELECT *, {category_columns}, ({intensive_predicate})::INTEGER AS any_data_intensive FROM ({adverts})"


def threshold_flags_sql(
    chunks: str = "FROM archive_chunks", min_sim: float = 0.45
) -> str:
    """Build SQL that groups chunks by advert and flags each advert by its data-related chunk count."""
    adverts = f"""
    SELECT date, job_id, soc_2020, left(soc_2020, 4) AS soc4, year, month, n_chunks_data
    FROM ({chunk_features_sql(chunks, min_sim)})
    """
    return flags_sql(adverts, "n_chunks_data >= 3", BROAD_ANCHORS)


def shares_sql(counts: str) -> str:
    """Build SQL that adds the four percentage share columns to ``counts``."""
    return f"""
    SELECT *,
           coalesce(100 * data_entry_jobs / nullif(total_jobs, 0), 0) AS data_entry_share,
           coalesce(100 * database_jobs / nullif(total_jobs, 0), 0) AS database_share,
           coalesce(100 * data_analytics_jobs / nullif(total_jobs, 0), 0) AS data_analytics_share,
           coalesce(100 * any_data_intensive_jobs / nullif(total_jobs, 0), 0) AS total_data_share
    FROM ({counts})
    """


def summary(flagged_adverts: str, group_column: str = "soc4") -> str:
    """Build SQL that aggregates flagged adverts into counts and shares per year and ``group_column``."""
    return shares_sql(f"""
    SELECT year, {group_column}, count(*) AS total_jobs, sum(data_entry)::BIGINT AS data_entry_jobs,
           sum(database)::BIGINT AS database_jobs,
           sum(data_analytics)::BIGINT AS data_analytics_jobs,
           sum(any_data_intensive)::BIGINT AS any_data_intensive_jobs
    FROM ({flagged_adverts}) GROUP BY year, {group_column}
    """)


def _top_occupations_sql(occupations: str) -> str:
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY ranking, year
        ORDER BY if(ranking = 'share', round(total_data_share, 9), any_data_intensive_jobs) DESC,
                 soc4 NULLS LAST
    )::INTEGER AS position
    FROM (SELECT *, unnest(['share', 'volume']) AS ranking FROM ({occupations}))
    QUALIFY position <= 20
    """


VOCABULARY_FLAGS = flags_sql(
    build_terms_per_advert_sql(POLISHED_VOCABULARY),
    "unique_data_terms >= 3",
    STRICT_ANCHORS,
)

VOCABULARY_OCCUPATIONS = summary(VOCABULARY_FLAGS)

THRESHOLD_FLAGS = threshold_flags_sql()

THRESHOLD_OCCUPATIONS = summary(THRESHOLD_FLAGS)

TOP_OCCUPATIONS = f"""
SELECT ranking, year, position, soc4, total_jobs, any_data_intensive_jobs, total_data_share
FROM ({_top_occupations_sql(VOCABULARY_OCCUPATIONS)})
"""

TOP_OCCUPATION_CATEGORIES = f"""
SELECT ranking, year, position, soc4,
       unnest(['Data entry', 'Database', 'Data analytics']) AS category,
       unnest([data_entry_jobs, database_jobs, data_analytics_jobs]) AS jobs,
       unnest([data_entry_share, database_share, data_analytics_share]) AS share
FROM ({_top_occupations_sql(THRESHOLD_OCCUPATIONS)})
"""

TOP_ADVERTS = f"""
SELECT row_number() OVER (
           ORDER BY round(avg_sim_data, 9) DESC, job_id NULLS LAST, date, soc_2020 NULLS LAST
       )::INTEGER AS position,
       job_id, date, soc_2020, avg_sim_data, n_chunks_data, top_chunks
FROM ({chunk_features_sql()}) WHERE year = 2024 QUALIFY position <= 10
"""

THRESHOLD_SWEEP = """
WITH hits AS (
    SELECT year(date)::INTEGER AS year, min_sim,
           count(*) FILTER (sim_data >= min_sim::DOUBLE AND NOT isnan(sim_data)) AS n
    FROM (SELECT *, unnest(['0.01', '0.35', '0.45', '0.50']) AS min_sim FROM archive_chunks)
    GROUP BY date, job_id, soc_2020, min_sim
)
SELECT year, min_sim, min_chunks, count(*) AS all_adverts,
       count(*) FILTER (n > 0) AS signal_adverts,
       count(*) FILTER (n >= min_chunks) AS intensive_adverts,
       100 * intensive_adverts / all_adverts AS share_of_all,
       coalesce(100 * intensive_adverts / nullif(signal_adverts, 0), 0) AS share_of_signal
FROM (SELECT *, unnest([1, 2, 3, 5]) AS min_chunks FROM hits) GROUP BY year, min_sim, min_chunks
"""

MONTHLY_INTENSITY = f"""
WITH months AS MATERIALIZED (
    SELECT soc4, year, month, count(*) AS total_jobs,
           sum(any_data_intensive)::BIGINT AS any_data_intensive_jobs,
           100 * any_data_intensive_jobs / total_jobs AS total_data_share
    FROM ({THRESHOLD_FLAGS}) GROUP BY soc4, year, month
)
SELECT a.*, 100 * sum(b.any_data_intensive_jobs) / sum(b.total_jobs) AS trailing_share
FROM months a JOIN months b ON a.soc4 IS NOT DISTINCT FROM b.soc4
    AND 12 * (a.year - b.year) + a.month - b.month BETWEEN 0 AND 11
GROUP BY ALL
"""

REGIONAL_INTENSITY = f"""
{extraction_ctes()},
intensive AS (
    SELECT advert FROM chunks WHERE sim_data >= 0.45 GROUP BY advert HAVING count(*) >= 3
),
areas AS (
    SELECT year, area_level, area, count(*) AS total_jobs,
           count(intensive.advert) AS any_data_intensive_jobs,
           100 * any_data_intensive_jobs / total_jobs AS total_data_share
    FROM (
        SELECT advert, year, unnest(['district', 'region', 'all']) AS area_level,
               unnest([region_lad_value, region, NULL]) AS area
        FROM dated
    ) LEFT JOIN intensive USING (advert) GROUP BY year, area_level, area
)
SELECT a.*, a.total_data_share / nullif(b.total_data_share, 0) AS relative_to_all
FROM areas a JOIN areas b ON a.year = b.year AND b.area_level = 'all'
"""

CONCEPT_INTENSITY = f"""
{extraction_ctes(("data", "safety", "repairs"))},
intensive AS (
    SELECT advert, target FROM chunks WHERE sim_data >= 0.45
    GROUP BY advert, target HAVING count(*) >= 3
)
SELECT target, year, count(*) AS total_jobs, count(intensive.advert) AS intensive_jobs,
       100 * intensive_jobs / total_jobs AS intensive_share
FROM (SELECT advert, year, unnest(['data', 'safety', 'repairs']) AS target FROM dated)
LEFT JOIN intensive USING (advert, target) GROUP BY target, year
"""
