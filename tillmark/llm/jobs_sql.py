"""DuckDB equivalents of the corpus jobs expressible in plain SQL, run over views named after the input tables."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS "rank", vec_id, score
FROM scored
QUALIFY "rank" <= 10
"""

# Only valid for conversations short enough to be rendered as a single part.
MAXIMAL_CONVERSATIONS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce("role", 'unknown') AS speaker, coalesce("text", '') AS said
    FROM conversations
    WHERE conv_id IS NOT NULL
),
chats AS (
    SELECT conv_id,
           list('<|im_start|>' || speaker || chr(10) || said || '<|im_end|>' || chr(10)
                ORDER BY turn NULLS LAST, speaker, md5(md5(said))) AS rendered
    FROM turns
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, len(rendered) AS n_turns, count(*) AS n_copies,
       array_to_string(rendered, '') AS "text"
FROM chats
WHERE NOT EXISTS (
    FROM chats longer
    WHERE len(longer.rendered) > len(chats.rendered) AND longer.rendered[:len(chats.rendered)] = chats.rendered
)
GROUP BY rendered
"""
