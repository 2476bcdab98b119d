"""DuckDB SQL equivalents of the queries in ``sectors``."""

from worklens.queries.adverts_sql import SECTION_BY_RULE
from worklens.queries.occupations_sql import (
    THRESHOLD_OCCUPATIONS,
    VOCABULARY_OCCUPATIONS,
    flags_sql,
    summary,
    shares_sql,
)
from worklens.settings import BROAD_ANCHORS

CENSUS_CELLS = """
SELECT left(soc_label, 4) AS soc4, soc_label, column_name,
       CASE WHEN regexp_full_match(replace(cell, ',', ''), ' *[0-9]{1,12} *')
            THEN trim(replace(cell, ',', ''))::BIGINT ELSE 0 END AS workers
FROM census UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (soc_label))))
WHERE regexp_matches(soc_label, '^[0-9]{4}')
"""

YEARLY_ACCOUNTS = r"""
SELECT trim(year)::INTEGER AS accounts_year, upper(trim(sic_code, ' ')) AS sic_code,
       max(CASE WHEN regexp_full_match(gva_basic_prices, ' *-?[0-9]+(\.[0-9]+)? *')
                THEN gva_basic_prices::DOUBLE END) AS gva_basic_prices,
       max(CASE WHEN regexp_full_match(comp_emp, ' *-?[0-9]+(\.[0-9]+)? *')
                THEN comp_emp::DOUBLE END) AS comp_emp
FROM supply_use WHERE regexp_full_match(year, ' *[0-9]{4} *') AND trim(sic_code, ' ') <> ''
GROUP BY 1, 2
"""

BENCHMARK_ACCOUNTS = f"""
SELECT sic_code, gva_basic_prices, comp_emp FROM ({YEARLY_ACCOUNTS}) WHERE accounts_year = 2023
"""


def _weights(strict: bool) -> str:
    return f"""
    SELECT soc4, sic_code, sum(workers)::BIGINT AS n_sic,
           sum(sum(workers)) OVER (PARTITION BY soc4)::BIGINT AS total_soc,
           coalesce(n_sic / nullif(total_soc, 0), 0) AS weight
    FROM (
        SELECT *, try_cast(column_name[5:] AS INTEGER) AS n,
               CASE WHEN {strict} AND n IN (34, 48, 54, 76) THEN NULL
                    WHEN n BETWEEN 1 AND 3 THEN 'A' WHEN n BETWEEN 5 AND 39 THEN 'B-E'
                    WHEN n BETWEEN 41 AND 43 THEN 'F' WHEN n BETWEEN 45 AND 56 THEN 'G-I'
                    WHEN n BETWEEN 58 AND 63 THEN 'J' WHEN n BETWEEN 64 AND 66 THEN 'K'
                    WHEN n = 68 THEN 'L' WHEN n BETWEEN 69 AND 82 THEN 'M-N'
                    WHEN n BETWEEN 84 AND 88 THEN 'O-Q' WHEN n BETWEEN 90 AND 98 THEN 'R-T'
                    WHEN n = 99 THEN 'U' END AS sic_code
        FROM ({CENSUS_CELLS})
    )
    WHERE sic_code IS NOT NULL AND ({strict} OR workers > 0) GROUP BY soc4, sic_code
    """


CENSUS_WEIGHTS = _weights(strict=False)

STRICT_CENSUS_WEIGHTS = _weights(strict=True)


def sector_allocation_sql(occupations: str, weights: str = CENSUS_WEIGHTS) -> str:
    """Build SQL that allocates occupation counts to industry groups using ``weights``."""
    return shares_sql(f"""
    SELECT year, sic_code, sum(total_jobs * weight) AS total_jobs,
           sum(data_entry_jobs * weight) AS data_entry_jobs,
           sum(database_jobs * weight) AS database_jobs,
           sum(data_analytics_jobs * weight) AS data_analytics_jobs,
           sum(any_data_intensive_jobs * weight) AS any_data_intensive_jobs
    FROM ({occupations}) JOIN ({weights}) USING (soc4) GROUP BY year, sic_code
    """)


def rule_based_summary_sql(adverts: str, group_column: str) -> str:
    """Build SQL that summarises adverts by year and either ``section`` or ``sic_code``.

    The ``adverts`` query must include an ``n_chunks_data`` column.
    """
    adverts_with_sections = f"""
    SELECT year, n_chunks_data, left(soc_2020, 4) AS soc4, {SECTION_BY_RULE} AS section,
           CASE section WHEN 'C' THEN 'B-E' WHEN 'G' THEN 'G-I' WHEN 'M' THEN 'M-N'
                        WHEN 'N' THEN 'M-N' WHEN 'Q' THEN 'O-Q' ELSE section END AS sic_code
    FROM ({adverts}) WHERE section IS NOT NULL
    """
    return summary(
        flags_sql(adverts_with_sections, "n_chunks_data >= 1", BROAD_ANCHORS),
        group_column,
    )


WEIGHT_SUM_EXTREMES = f"""
SELECT side, row_number() OVER (
           PARTITION BY side ORDER BY if(side = 'highest', -sum_weight, sum_weight), soc4
       )::INTEGER AS position, soc4, sum_weight
FROM (
    SELECT soc4, round(sum(weight), 9) AS sum_weight, unnest(['highest', 'lowest']) AS side
    FROM ({STRICT_CENSUS_WEIGHTS}) GROUP BY soc4
) QUALIFY position <= 20
"""

VOCABULARY_SECTORS = sector_allocation_sql(VOCABULARY_OCCUPATIONS)

_ARCHIVE_CHUNK_COUNTS = """
SELECT *, len(list_filter(sim_scores, lambda s: s >= 0.01 AND NOT isnan(s))) AS n_chunks_data
FROM archive_packed
"""

RULE_SECTIONS = rule_based_summary_sql(_ARCHIVE_CHUNK_COUNTS, "section")

RULE_GROUPS = f"""
SELECT year, sic_code, total_jobs, COLUMNS('_share$') FROM ({rule_based_summary_sql(_ARCHIVE_CHUNK_COUNTS, "sic_code")})
"""

ALLOCATION_LOSSES = f"""
WITH occupations AS MATERIALIZED ({THRESHOLD_OCCUPATIONS})
SELECT year, 'no_census_weights' AS reason, soc4 AS code, total_jobs::DOUBLE AS total_jobs,
       any_data_intensive_jobs::DOUBLE AS any_data_intensive_jobs
FROM occupations ANTI JOIN ({CENSUS_WEIGHTS}) USING (soc4)
UNION ALL
SELECT year, 'no_accounts', sic_code, total_jobs, any_data_intensive_jobs
FROM ({sector_allocation_sql("FROM occupations")}) ANTI JOIN ({BENCHMARK_ACCOUNTS}) USING (sic_code)
"""

INTENSITY_TREND = f"""
WITH occupations AS MATERIALIZED ({VOCABULARY_OCCUPATIONS})
SELECT basis, year, sum(total_jobs) AS total_jobs,
       sum(any_data_intensive_jobs) AS any_data_intensive_jobs,
       100 * sum(any_data_intensive_jobs) / sum(total_jobs) AS data_intensive_share
FROM (
    SELECT 'occupations' AS basis, * FROM occupations
    UNION ALL BY NAME
    SELECT 'valued_sectors' AS basis, *
    FROM ({sector_allocation_sql("FROM occupations")}) SEMI JOIN ({BENCHMARK_ACCOUNTS}) USING (sic_code)
) GROUP BY basis, year
"""

RAKED_ALLOCATION = f"""
WITH RECURSIVE weights AS MATERIALIZED ({CENSUS_WEIGHTS}),
cells AS MATERIALIZED (
    SELECT year, soc4, sic_code, total_jobs, total_data_share, total_jobs * weight AS cell
    FROM ({THRESHOLD_OCCUPATIONS}) JOIN weights USING (soc4)
),
targets AS (
    SELECT year, sic_code,
           sum(jobs) OVER (PARTITION BY year) * workers / sum(workers) OVER (PARTITION BY year)
               AS target_jobs
    FROM (SELECT year, sic_code, sum(cell) AS jobs FROM cells GROUP BY ALL)
    JOIN (SELECT sic_code, sum(n_sic) AS workers FROM weights GROUP BY ALL) USING (sic_code)
),
fitted AS (
    SELECT 0 AS step, * FROM cells JOIN targets USING (year, sic_code)
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step, cell * total_jobs / sum(cell) OVER (PARTITION BY year, soc4) AS cell
    )
    FROM (
        SELECT * REPLACE (cell * target_jobs / sum(cell) OVER (PARTITION BY year, sic_code) AS cell)
        FROM fitted WHERE step < 20
    )
)
SELECT year, sic_code, target_jobs, sum(cell) AS raked_jobs,
       sum(cell * total_data_share) / sum(cell) AS total_data_share
FROM fitted WHERE step = 20 GROUP BY year, sic_code, target_jobs
"""
