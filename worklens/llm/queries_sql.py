"""DuckDB versions of the corpus queries expressible in SQL. They compare texts, not hashes."""

MAXIMAL_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
), chats AS (
    SELECT conv_id, list([role, text] ORDER BY
        turn NULLS FIRST, sha256(concat_ws(':', strlen(role), role, text))) AS turns
    FROM turns GROUP BY conv_id
), distinct_chats AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, turns FROM chats GROUP BY turns
), proper_prefixes AS (
    SELECT turns[:n] AS turns FROM (SELECT turns, unnest(range(1, len(turns))) AS n FROM chats)
), parts AS (
    SELECT *, unnest(range((len(turns) - 1) // 4096 + 1)) AS part
    FROM distinct_chats ANTI JOIN proper_prefixes USING (turns)
)
SELECT conv_id, part, len(turns) AS n_turns, n_copies, array_to_string(list_transform(
    turns[part * 4096 + 1 : (part + 1) * 4096],
    lambda said: '<|im_start|>' || said[1] || chr(10) || said[2] || '<|im_end|>' || chr(10)
), '') AS text
FROM parts
"""
