"""DuckDB SQL equivalents of the queries in ``text``."""

from collections.abc import Sequence

from worklens.queries.adverts_sql import DATED_ADVERTS

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def lower_case_sql(text_expr: str) -> str:
    """Build a SQL expression that applies full Unicode lower-casing.

    DuckDB's ``lower`` drops the dot from a dotted capital I and does not handle Greek final sigma.
    """
    final_sigma = r"'(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g'"
    return f"lower(regexp_replace(replace({text_expr}, 'İ', 'i' || chr(775)), {final_sigma}))"


def summed_vectors_sql(texts: str, vectors: str) -> str:
    """Build SQL that sums each text's word vectors into (text, dimension, value, length) rows.

    Texts with no in-vocabulary words are omitted.
    """
    return f"""
    SELECT text, dimension, sum(value::DOUBLE) AS value,
           sqrt(sum(pow(sum(value::DOUBLE), 2)) OVER (PARTITION BY text)) AS length
    FROM (
        SELECT text, unnest(vector) AS value, generate_subscripts(vector, 1) AS dimension
        FROM (SELECT text, unnest(regexp_extract_all({lower_case_sql("text")}, '{WORD}')) AS word
              FROM ({texts}))
        JOIN {vectors} USING (word)
    ) GROUP BY text, dimension
    """


def cosine_similarity_sql(texts: str, targets: str, vectors: str) -> str:
    """Build SQL that returns (text, target, cosine) where both vectors exist and are non-zero."""
    return f"""
    SELECT a.text, b.text AS target,
           sum(a.value * b.value ORDER BY dimension) / (a.length * b.length) AS cosine
    FROM ({summed_vectors_sql(texts, vectors)}) a
    JOIN ({summed_vectors_sql(targets, vectors)}) b USING (dimension)
    WHERE a.length > 0 AND b.length > 0 GROUP BY a.text, b.text, a.length, b.length
    """


def text_rows_sql(texts: Sequence[str]) -> str:
    """Build SQL that returns one row per string in ``texts``."""
    return f"SELECT unnest({list(texts)}) AS text"


def extraction_ctes(targets: Sequence[str] = ("data",), compact: bool = False) -> str:
    """Build the WITH clause that defines the ``dated``, ``phrases`` and ``chunks`` CTEs."""
    label_expr = (
        "left(phrase, 100)"
        if compact
        else r"trim(regexp_replace(phrase, '\p{Nd}', '', 'g'))"
    )
    scores = cosine_similarity_sql(
        "SELECT DISTINCT phrase AS text FROM phrases",
        text_rows_sql(targets),
        "word_vectors",
    )
    return f"""
    WITH dated AS MATERIALIZED (SELECT row_number() OVER () AS advert, * FROM ({DATED_ADVERTS})),
    tokens AS (
        SELECT advert, unnest(found) AS token, generate_subscripts(found, 1) AS place
        FROM (SELECT advert, regexp_extract_all({lower_case_sql("full_text")}, '{WORD}|[^ ]') AS found
              FROM dated)
    ),
    marked AS (
        SELECT *, NOT regexp_full_match(token, '{WORD}')
                  OR token IN (SELECT word FROM stop_words) AS is_break
        FROM tokens
    ),
    runs AS (
        SELECT *, sum(is_break::INTEGER) OVER (PARTITION BY advert ORDER BY place) AS run
        FROM marked
    ),
    phrases AS MATERIALIZED (
        SELECT advert, run, string_agg(token, ' ' ORDER BY place) AS phrase
        FROM runs WHERE NOT is_break GROUP BY advert, run
    ),
    chunks AS MATERIALIZED (
        SELECT advert, run, target, {label_expr} AS noun_chunk, cosine AS sim_data
        FROM phrases JOIN ({scores}) ON phrase = text WHERE noun_chunk <> ''
    )
    """


def _text_features_sql(compact: bool) -> str:
    order_by_score = "ORDER BY round(sim_data, 9) DESC, run"
    return f"""
    {extraction_ctes(compact=compact)}
    SELECT job_id, soc_2020, date, year, month,
           coalesce(total, 0)::INTEGER AS n_chunks_total, coalesce(n, 0)::INTEGER AS n_chunks_data,
           coalesce(mean, {0 if compact else "NULL"}) AS avg_sim_data,
           coalesce(labels[:10], []) AS top_chunks, coalesce(scores[:10], []) AS top_sims
    FROM dated
    LEFT JOIN (SELECT advert, count(*) AS total FROM phrases GROUP BY advert) USING (advert)
    LEFT JOIN (
        SELECT advert, count(*) AS n, avg(sim_data) AS mean,
               list(noun_chunk {order_by_score}) AS labels, list(sim_data {order_by_score}) AS scores
        FROM chunks WHERE sim_data >= 0.01 GROUP BY advert
    ) USING (advert)
    """


def chunk_features_sql(
    chunks: str = "FROM archive_chunks", min_sim: float = 0.45
) -> str:
    """Build SQL that aggregates chunks scoring at least ``min_sim`` into one row per advert."""
    return f"""
    SELECT date, job_id, soc_2020, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
           count(*) AS n_chunks_data, avg(sim_data) AS avg_sim_data,
           list(noun_chunk ORDER BY sim_data DESC, noun_chunk) AS top_chunks,
           list(sim_data ORDER BY sim_data DESC) AS top_sims
    FROM ({chunks}) WHERE sim_data >= {min_sim} AND NOT isnan(sim_data)
    GROUP BY date, job_id, soc_2020
    """


EXTRACTED_CHUNKS = f"""
{extraction_ctes()}
SELECT job_id, soc_2020, date, noun_chunk, sim_data FROM dated JOIN chunks USING (advert)
"""

PACKED_CHUNKS = f"""
{extraction_ctes()}
SELECT job_id, soc_2020, year, month,
       coalesce(labels, []) AS noun_chunks, coalesce(scores, []) AS sim_scores
FROM dated LEFT JOIN (
    SELECT advert, list(noun_chunk ORDER BY run) AS labels, list(sim_data ORDER BY run) AS scores
    FROM chunks GROUP BY advert
) USING (advert)
"""

TEXT_FEATURES = _text_features_sql(compact=False)

COMPACT_TEXT_FEATURES = _text_features_sql(compact=True)

UNPACKED_CHUNKS = """
SELECT job_id, soc_2020, year, month,
       unnest(range(1, greatest(len(noun_chunks), len(sim_scores)) + 1))::INTEGER AS position,
       unnest(noun_chunks) AS noun_chunk, unnest(sim_scores) AS sim_data
FROM archive_packed
"""

CHUNK_FEATURES = chunk_features_sql()

STAGE_COUNTS = f"""
{extraction_ctes()}
SELECT year, count(DISTINCT advert) AS loaded_rows, count(sim_data) AS chunks,
       count(DISTINCT [job_id]) FILTER (sim_data IS NOT NULL) AS adverts_with_chunks,
       count(DISTINCT (date, job_id, soc_2020)) FILTER (sim_data >= 0.45) AS feature_rows,
       count(*) FILTER (sim_data >= 0.45) / nullif(feature_rows, 0) AS mean_data_chunks
FROM dated LEFT JOIN chunks USING (advert) GROUP BY ROLLUP (year)
"""
