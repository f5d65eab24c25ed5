"""DuckDB SQL equivalents for a subset of the results of ``factorlake.llm.queries``."""

UNIGRAM_SCORES = r"""
WITH texts AS (
    SELECT doc_id, list_reduce(
               [ascii(digit)::BIGINT FOR digit IN string_split(doc_id::VARCHAR, '')],
               lambda crc, byte: list_reduce(
                   range(8), lambda bits, i: xor(bits >> 1, (bits & 1) * 3988292384), xor(crc, byte)),
               4294967295) AS crc,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

MAXIMAL_TRANSCRIPTS = """
WITH logs AS (
    SELECT conv_id, count(*)::INT AS n_turns,
           string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), '' ORDER BY turn) AS text
    FROM conversations GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies, text FROM logs own
WHERE NOT EXISTS (FROM logs other WHERE other.n_turns > own.n_turns AND starts_with(other.text, own.text))
GROUP BY n_turns, text
"""
