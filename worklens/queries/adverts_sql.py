"""DuckDB reference SQL for the queries in ``adverts``."""

DATED_ADVERTS = """
SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month
FROM adverts WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31'
"""

SOC4_DIGITS = "nullif(regexp_extract(soc_2020, '[0-9]{4}'), '')"

SECTION_BY_RULE = r"""
CASE regexp_extract(soc_2020, '[^\p{Z}\x{9}-\x{D}\x{85}]')
    WHEN '1' THEN 'M' WHEN '2' THEN 'M' WHEN '3' THEN 'J' WHEN '4' THEN 'N' WHEN '5' THEN 'F'
    WHEN '6' THEN 'Q' WHEN '7' THEN 'G' WHEN '8' THEN 'C' WHEN '9' THEN 'N'
END
"""

LOADED_ADVERTS = f"""
SELECT job_id, date, soc_2020, job_title, full_text, year, month FROM ({DATED_ADVERTS})
"""

ADVERTS_PER_SELECTION = """
WITH selected AS (
    SELECT selection, unnest(years) AS year
    FROM (VALUES ('ALL', [2020, 2021, 2022, 2023, 2024, 2025]), ('2021-2023', [2021, 2022, 2023]),
                 ('2024', [2024]), ('2020,2022', [2020, 2022])) AS selections(selection, years)
)
SELECT selection, year, true AS accepted, count(date) AS n_adverts
FROM selected LEFT JOIN adverts ON year(date) = year GROUP BY selection, year
UNION ALL SELECT '2019-2021', NULL, false, NULL
"""

CODE_PROFILE = f"""
SELECT soc_2020, count(*) AS n_rows, left(soc_2020, 4) AS soc4_prefix,
       {SOC4_DIGITS} AS soc4_digits, {SECTION_BY_RULE} AS section
FROM adverts GROUP BY soc_2020
"""

DELIVERY_FAULTS = f"""
WITH marked AS (
    SELECT *, coalesce(year(date) BETWEEN 2020 AND 2025, false) AS dated,
           min(run_id) OVER (PARTITION BY job_id) AS first_run,
           CASE WHEN regexp_full_match(run_id, 'run-[0-9]{{4}}-(0[1-9]|1[0-2])')
                THEN run_id[5:8]::INTEGER * 12 + run_id[10:11]::INTEGER END AS run_month
    FROM adverts
)
SELECT run_id, count(*) AS n_rows,
       count(*) FILTER (NOT dated) AS bad_date,
       count(*) FILTER (job_id IS NULL) AS no_job_id,
       count(*) FILTER ({SOC4_DIGITS} IS NULL) AS no_soc4,
       count(*) FILTER (coalesce(full_text, '') = '') AS empty_text,
       count(*) FILTER (dated AND run_month - year(date) * 12 - month(date) >= 2) AS late_rows,
       count(job_id) - count(DISTINCT job_id) AS repeated_rows,
       count(DISTINCT job_id) FILTER (run_id > first_run) AS resent_ids
FROM marked GROUP BY run_id
"""

ADVERTS_WITH_KEYWORDS = """
SELECT job_id, date, soc_2020,
       CASE WHEN soc_2020 IN ('2133', '2134', '2135', '2136', '2421', '2424')
            THEN coalesce(full_text, '')
                 || ' Keywords: data analytics, python programming, sql database management,'
                 || ' machine learning, statistical modeling, dashboard visualization.'
            ELSE full_text END AS full_text
FROM adverts
"""
