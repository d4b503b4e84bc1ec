-- DuckDB: what audit_chats must read back from formatted conversations of plain text, taken from the turns themselves.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), chats AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS listed,
           string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS learned,
           sum(len(regexp_extract_all(role, '<([|\\]|$)')) + len(regexp_extract_all(text, '<([|\\]|$)'))) AS escapes,
           sum(length('<|im_start|>' || replace(role, chr(10), '<|line_feed|>') || text || '<|im_end|>') + 2) AS marked
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listed) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
       CAST(marked + escapes AS BIGINT) AS formatted_chars, CAST(0 AS BIGINT) AS n_attachments,
       CAST(0 AS BIGINT) AS expanded_tokens, CAST(0 AS BIGINT) AS segment
FROM chats
