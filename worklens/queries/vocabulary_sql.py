"""DuckDB SQL equivalents of the queries in ``vocabulary``."""

import itertools

from worklens.queries.adverts_sql import SOC4_DIGITS
from worklens.queries.text_sql import cosine_similarity_sql, text_rows_sql
from worklens.settings import BROAD_ANCHORS, GOLD_TERMS, STRICT_ANCHORS, Anchors

ARCHIVE = "FROM archive_packed"


def build_anchor_group_sql(anchors: Anchors) -> str:
    """Build a CASE expression that maps ``soc4`` to its anchor group, or null if unmatched."""
    cases = " ".join(
        f"WHEN soc4 IN {list(codes)} THEN '{name}'" for name, codes in anchors.items()
    )
    return f"CASE {cases} END"


def build_term_occurrences_sql(packed_sql: str = ARCHIVE, min_sim: float = 0.35) -> str:
    """Build SQL that returns one row per occurrence of a data-related term.

    ``id`` wraps the advert ID in a list so that null counts as one distinct value.
    """
    return f"""
    SELECT * FROM (
        SELECT year, job_id, [job_id] AS id, soc_2020, {SOC4_DIGITS} AS soc4,
               unnest(noun_chunks) AS noun_chunk, unnest(sim_scores) AS sim_data
        FROM ({packed_sql})
    )
    WHERE soc4 IS NOT NULL AND noun_chunk IS NOT NULL
      AND sim_data >= {min_sim} AND NOT isnan(sim_data)
    """


def _build_frequency_ctes(packed_sql: str, anchors: Anchors, min_sim: float) -> str:
    return f"""
    WITH uses AS MATERIALIZED (
        SELECT *, {build_anchor_group_sql(anchors)} AS anchor_group FROM ({build_term_occurrences_sql(packed_sql, min_sim)})
    ),
    overall AS (
        SELECT noun_chunk, count(DISTINCT id) AS global_count, avg(sim_data) AS avg_sim,
               (SELECT count(DISTINCT id) FROM uses) AS everyone
        FROM uses GROUP BY noun_chunk
    ),
    in_groups AS (
        SELECT *, (group_count / group_size) / (global_count / everyone) AS relative_frequency
        FROM (SELECT noun_chunk, anchor_group, count(DISTINCT id) AS group_count
              FROM uses GROUP BY ALL)
        JOIN (SELECT anchor_group, count(DISTINCT id) AS group_size FROM uses GROUP BY ALL)
            USING (anchor_group)
        JOIN overall USING (noun_chunk)
    )
    """


def build_learned_vocabulary_sql(
    packed_sql: str = ARCHIVE,
    anchors: Anchors = STRICT_ANCHORS,
    min_sim: float = 0.35,
    min_adverts: int = 5,
) -> str:
    """Build SQL that learns the vocabulary from packed rows."""
    return f"""
    {_build_frequency_ctes(packed_sql, anchors, min_sim)}
    SELECT noun_chunk, max(relative_frequency) AS relative_share, avg_sim, global_count
    FROM in_groups WHERE global_count >= {min_adverts} GROUP BY noun_chunk, avg_sim, global_count
    HAVING bool_or(group_count * everyone >= 10 * group_size * global_count)
    """


def _build_gold_score_sql(terms_sql: str) -> str:
    scores_sql = cosine_similarity_sql(
        "SELECT noun_chunk AS text FROM terms",
        text_rows_sql(GOLD_TERMS),
        "polish_vectors",
    )
    return f"""
    WITH terms AS MATERIALIZED ({terms_sql})
    SELECT terms.*, CASE WHEN known = {len(GOLD_TERMS)} THEN best ELSE greatest(best, 0) END
                    AS gold_sim_score
    FROM terms
    LEFT JOIN (SELECT text, max(cosine) AS best, count(*) AS known FROM ({scores_sql}) GROUP BY text)
        ON noun_chunk = text
    """


def build_polished_vocabulary_sql(terms_sql: str) -> str:
    """Build SQL that keeps the terms meeting the gold similarity threshold."""
    return f"SELECT * FROM ({_build_gold_score_sql(terms_sql)}) WHERE gold_sim_score >= 0.45"


def build_terms_per_advert_sql(
    vocabulary_sql: str, packed_sql: str = ARCHIVE, min_sim: float = 0.35
) -> str:
    """Build SQL that counts distinct vocabulary terms per advert."""
    return f"""
    SELECT a.*, count(DISTINCT u.noun_chunk) AS unique_data_terms
    FROM (SELECT DISTINCT year, job_id, soc_2020, {SOC4_DIGITS} AS soc4 FROM ({packed_sql})) a
    LEFT JOIN (FROM ({build_term_occurrences_sql(packed_sql, min_sim)}) SEMI JOIN ({vocabulary_sql}) USING (noun_chunk)) u
        ON a.year = u.year AND a.soc_2020 = u.soc_2020 AND a.job_id IS NOT DISTINCT FROM u.job_id
    WHERE a.soc4 IS NOT NULL GROUP BY ALL
    """


def _build_sweep_case_sql(anchors: str, min_sim: str, min_adverts: int) -> str:
    anchor_groups = {"strict": STRICT_ANCHORS, "broad": BROAD_ANCHORS}[anchors]
    return f"""(
    WITH vocabulary AS MATERIALIZED ({build_learned_vocabulary_sql(ARCHIVE, anchor_groups, float(min_sim), min_adverts)})
    SELECT '{anchors}' AS anchors, '{min_sim}' AS min_sim, {min_adverts} AS min_adverts,
           (SELECT count(*) FROM vocabulary) AS n_terms, count(*) AS total_jobs,
           count(*) FILTER (unique_data_terms >= 3) AS any_data_intensive_jobs,
           coalesce(100 * any_data_intensive_jobs / nullif(total_jobs, 0), 0) AS total_data_share
    FROM ({build_terms_per_advert_sql("FROM vocabulary", ARCHIVE, float(min_sim))})
    )"""


TERM_FREQUENCY = f"""
{_build_frequency_ctes(ARCHIVE, STRICT_ANCHORS, 0.35)}
SELECT noun_chunk, global_count, avg_sim, global_count / everyone AS share_economy FROM overall
"""

ANCHOR_TERM_FREQUENCY = f"""
{_build_frequency_ctes(ARCHIVE, STRICT_ANCHORS, 0.35)}
SELECT noun_chunk, anchor_group, group_count, group_count / group_size AS share_group,
       relative_frequency
FROM in_groups
"""

LEARNED_VOCABULARY = build_learned_vocabulary_sql()

GOLD_SIMILARITY = _build_gold_score_sql("""
SELECT DISTINCT * FROM (SELECT unnest(noun_chunks) AS noun_chunk FROM archive_packed)
WHERE noun_chunk IS NOT NULL
""")

POLISHED_VOCABULARY = build_polished_vocabulary_sql(LEARNED_VOCABULARY)

COVERAGE = f"""
SELECT *, coalesce((20000 * valid_adverts + total_rows) // nullif(2 * total_rows, 0), 0) / 100
          AS coverage_pct
FROM (
    SELECT (SELECT count(*) FROM archive_packed) AS total_rows,
           (SELECT count(*) FROM archive_packed WHERE {SOC4_DIGITS} IS NULL) AS unparseable_rows,
           count(DISTINCT id) AS valid_adverts,
           count(DISTINCT id) FILTER ({build_anchor_group_sql(STRICT_ANCHORS)} IS NOT NULL)
               AS valid_anchor_adverts
    FROM ({build_term_occurrences_sql()})
)
"""

TOP_TERMS = f"""
WITH vocabulary AS MATERIALIZED (
    SELECT noun_chunk, global_count, relative_share, gold_sim_score FROM ({POLISHED_VOCABULARY})
)
SELECT 'volume' AS ranking,
       row_number() OVER (ORDER BY global_count DESC, noun_chunk)::INTEGER AS position, *
FROM vocabulary QUALIFY position <= 30
UNION ALL
SELECT 'specificity',
       row_number() OVER (ORDER BY round(relative_share, 9) DESC, noun_chunk)::INTEGER AS position,
       *
FROM vocabulary QUALIFY position <= 50
"""

TERM_WEIGHTS = rf"""
SELECT row_number() OVER (ORDER BY round(weight, 9) DESC, term)::INTEGER AS position, *
FROM (
    SELECT regexp_replace(noun_chunk, '[\r\n]', ' ', 'g') AS term, max(relative_share) AS weight
    FROM ({POLISHED_VOCABULARY}) GROUP BY term
) QUALIFY position <= 100
"""

VOCABULARY_SWEEP = " UNION ALL ".join(
    _build_sweep_case_sql(*case)
    for case in itertools.product(("strict", "broad"), ("0.35", "0.50"), (5, 500))
)

VOCABULARY_REVISION = f"""
SELECT year, count(*) AS total_jobs,
       count(*) FILTER (was) AS intensive_old, count(*) FILTER (now) AS intensive_new,
       count(*) FILTER (now AND NOT was) AS gained, count(*) FILTER (was AND NOT now) AS lost
FROM (
    SELECT a.year, a.unique_data_terms >= 3 AS was, b.unique_data_terms >= 3 AS now
    FROM ({build_terms_per_advert_sql(build_learned_vocabulary_sql(f"{ARCHIVE} WHERE year <= 2024"))}) a
    JOIN ({build_terms_per_advert_sql(LEARNED_VOCABULARY)}) b
        ON a.year = b.year AND a.soc_2020 = b.soc_2020 AND a.job_id IS NOT DISTINCT FROM b.job_id
) GROUP BY year
"""

TERM_DIFFUSION = f"""
SELECT noun_chunk, year, count(DISTINCT (id, soc_2020)) AS n_adverts,
       count(DISTINCT (id, soc_2020)) FILTER ({build_anchor_group_sql(STRICT_ANCHORS)} IS NULL)
           AS outside_anchors,
       count(DISTINCT soc4) AS n_occupations, 1000 * n_adverts / all_adverts AS per_thousand
FROM ({build_term_occurrences_sql()})
SEMI JOIN ({LEARNED_VOCABULARY}) USING (noun_chunk)
JOIN (
    SELECT year, count(DISTINCT (job_id, soc_2020)) AS all_adverts
    FROM archive_packed WHERE {SOC4_DIGITS} IS NOT NULL GROUP BY year
) USING (year)
GROUP BY noun_chunk, year, all_adverts
"""

_TERMS = "SELECT noun_chunk AS text FROM vocabulary"
_CONTENT_VECTORS = "(FROM word_vectors ANTI JOIN stop_words USING (word))"

TERM_VARIANTS = f"""
WITH RECURSIVE vocabulary AS MATERIALIZED ({LEARNED_VOCABULARY}),
links AS MATERIALIZED (FROM ({cosine_similarity_sql(_TERMS, _TERMS, _CONTENT_VECTORS)}) WHERE cosine >= 0.9),
reached(term, other) AS (
    SELECT noun_chunk, noun_chunk FROM vocabulary
    UNION SELECT term, target FROM reached JOIN links ON other = text
)
SELECT term AS noun_chunk, first(other ORDER BY global_count DESC, other) AS head_term,
       count(*) AS group_size
FROM reached JOIN vocabulary ON other = vocabulary.noun_chunk GROUP BY term
"""
