"""DuckDB reference SQL for the queries in ``diagnostics``."""

from worklens.queries.occupations_sql import VOCABULARY_FLAGS, VOCABULARY_OCCUPATIONS
from worklens.queries.sectors_sql import CENSUS_WEIGHTS, sector_allocation_sql
from worklens.queries.text_sql import extraction_ctes
from worklens.queries.valuation_sql import build_markup_valuation_sql
from worklens.queries.vocabulary_sql import (
    POLISHED_VOCABULARY,
    TERM_VARIANTS,
    build_terms_per_advert_sql,
    build_term_occurrences_sql,
)

CHUNK_LEXICON = f"""
{extraction_ctes()}
SELECT noun_chunk, count(*) AS n_uses, avg(sim_data) AS avg_sim FROM chunks GROUP BY noun_chunk
"""

MATCHING_THRESHOLDS = f"""
{extraction_ctes()},
known AS (
    SELECT min_sim, coalesce((
        SELECT 100 * avg((sim_data >= min_sim::DOUBLE)::INTEGER)
        FROM archive_chunks WHERE NOT isnan(sim_data)
    ), 0) AS known_share
    FROM (SELECT unnest(['0.35', '0.45', '0.50']) AS min_sim)
),
steps AS (
    SELECT DISTINCT floor(sim_data * 1000) / 1000 AS matching_min_sim,
           100 * cume_dist() OVER (ORDER BY floor(sim_data * 1000) DESC) AS matching_share
    FROM chunks
)
FROM known JOIN (SELECT *, unnest(['0.35', '0.45', '0.50']) AS min_sim FROM steps) USING (min_sim)
QUALIFY row_number() OVER (
    PARTITION BY min_sim ORDER BY round(abs(matching_share - known_share), 9), matching_min_sim DESC
) = 1
"""

ADVERT_TERMS = f"""
SELECT year, job_id, soc_2020, soc4, noun_chunk, count(*) AS n_uses
FROM ({build_term_occurrences_sql()}) SEMI JOIN ({POLISHED_VOCABULARY}) USING (noun_chunk) GROUP BY ALL
"""

GROUPING_EFFECT = f"""
WITH variants AS MATERIALIZED ({TERM_VARIANTS}),
by_groups AS (
    SELECT year FROM ({build_term_occurrences_sql()}) JOIN variants USING (noun_chunk)
    GROUP BY year, job_id, soc_2020 HAVING count(DISTINCT head_term) >= 3
)
SELECT year, count(*) AS total_jobs, count(*) FILTER (unique_data_terms >= 3) AS intensive_by_terms,
       (SELECT count(*) FROM by_groups WHERE by_groups.year = a.year) AS intensive_by_groups
FROM ({build_terms_per_advert_sql("FROM variants")}) a GROUP BY year
"""

VERDICT_AGREEMENT = f"""
WITH counted AS (
    SELECT year, [job_id] AS id, soc_2020,
           sum(len(list_filter(sim_scores, lambda s: s >= 0.45 AND NOT isnan(s)))) >= 3 AS b
    FROM archive_packed GROUP BY ALL
)
SELECT year, count(*) FILTER (a AND b) AS by_both, count(*) FILTER (a > b) AS vocabulary_only,
       count(*) FILTER (a < b) AS threshold_only, count(*) FILTER (NOT a AND NOT b) AS by_neither,
       1 - avg((a <> b)::INTEGER) / nullif(
           avg(a::INTEGER) + avg(b::INTEGER) - 2 * avg(a::INTEGER) * avg(b::INTEGER), 0) AS kappa
FROM (SELECT *, [job_id] AS id, any_data_intensive = 1 AS a FROM ({VOCABULARY_FLAGS}))
JOIN counted USING (year, id, soc_2020) GROUP BY year
"""

SECTOR_CONTRIBUTIONS = f"""
WITH occupations AS MATERIALIZED ({VOCABULARY_OCCUPATIONS})
SELECT year, sic_code, soc4, o.total_jobs * weight AS total_jobs,
       o.any_data_intensive_jobs * weight AS any_data_intensive_jobs,
       100 * o.any_data_intensive_jobs * weight / s.total_jobs AS share_points
FROM occupations o JOIN ({CENSUS_WEIGHTS}) USING (soc4)
JOIN ({sector_allocation_sql("FROM occupations")}) s USING (year, sic_code)
"""

SHIFT_SHARE = f"""
WITH occupations AS MATERIALIZED (
    SELECT *, total_jobs / sum(total_jobs) OVER (PARTITION BY year) AS part
    FROM ({VOCABULARY_OCCUPATIONS})
),
years AS (
    SELECT year, 100 * sum(any_data_intensive_jobs) / sum(total_jobs) AS share
    FROM occupations GROUP BY year
),
changed_jobs AS (
    SELECT a.year, sum((a.part + b.part) / 2 * (a.total_data_share - b.total_data_share)) AS points
    FROM occupations a JOIN occupations b ON a.soc4 = b.soc4 AND a.year = b.year + 1 GROUP BY a.year
)
SELECT a.year, b.share AS previous_share, a.share AS total_data_share,
       coalesce(points, 0) AS within_occupations,
       a.share - b.share - within_occupations AS occupation_mix
FROM years a LEFT JOIN changed_jobs USING (year) JOIN years b ON a.year = b.year + 1
"""

SAMPLING_ERRORS = f"""
WITH occupations AS MATERIALIZED ({VOCABULARY_OCCUPATIONS}),
spread AS (
    SELECT year, sic_code,
           sqrt(sum(weight ^ 2 * total_jobs * total_data_share * (100 - total_data_share))) AS sd
    FROM occupations JOIN ({CENSUS_WEIGHTS}) USING (soc4) GROUP BY year, sic_code
)
SELECT year, sic_code, total_data_share, sd / total_jobs AS share_error, total_investment_sector,
       alpha_sector * comp_emp * share_error / 100 AS investment_error
FROM ({build_markup_valuation_sql(sector_allocation_sql("FROM occupations"), on_total_share=True)})
JOIN spread USING (year, sic_code)
"""
