"""DuckDB reference SQL used by tests to verify the corpus queries that SQL can express."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT coalesce(id::VARCHAR, '') AS item_id,
        unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM items
), document_windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM worded, (SELECT DISTINCT size FROM items)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(passage))) AS word
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
GROUP BY id
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS all_words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated
    FROM windows
), judged AS (
    SELECT *,
        bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

CHAT_PERSPECTIVES = r"""
WITH messages AS (
    SELECT *, row_number() OVER (
        PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, text) - 1 AS place
    FROM (SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations)
), participants AS (
    SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role <> 'system'
), pieces AS (
    SELECT conv_id, perspective, place, place // 256 AS part, role = perspective AS learned,
        '<|im_start|>' || CASE
            WHEN role = perspective THEN 'assistant'
            WHEN role = 'system' THEN 'system'
            ELSE 'user name=' || regexp_replace(coalesce(role, 'unknown'), '\s+', '_', 'g')
        END || chr(10) AS header,
        regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM messages LEFT JOIN participants USING (conv_id)
), placed AS (
    SELECT *, (sum(length(header || body) + 1) OVER (
        PARTITION BY conv_id, perspective, part ORDER BY place) - 1)::INTEGER AS stop
    FROM pieces
)
SELECT conv_id, perspective, part, count(*) AS n_messages,
    string_agg(header || body || chr(10), '' ORDER BY place) AS text,
    coalesce(list({'start': stop - length(body)::INTEGER, 'end': stop} ORDER BY place)
        FILTER (learned), []) AS loss_spans,
    coalesce(sum(length(body)) FILTER (learned), 0)::BIGINT AS n_loss_chars
FROM placed
GROUP BY conv_id, perspective, part
"""
