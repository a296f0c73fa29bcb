-- No word holds a space, so ' start' and ' end' are tokens of their own.
WITH split AS (
    SELECT
        doc_id,
        -- CRC-32 of the id as text, bit by bit.
        xor(list_reduce(
            flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
            lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384),
            4294967295
        ), 4294967295) % 7 = 2 AS held_out,
        list_append(
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ),
            ' end'
        ) AS tokens
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(tokens) AS token, unnest(list_prepend(' start', tokens)[:-2]) AS history FROM split
),
totals AS (SELECT count(*) AS n, count(DISTINCT token) AS vocabulary FROM tokens WHERE NOT held_out),
counted AS (
    SELECT
        doc_id,
        held_out,
        n,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS of_token,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY history) AS of_history,
        count(*) FILTER (NOT held_out) OVER (PARTITION BY history, token) AS of_pair,
        (of_token + 1) / (n + vocabulary + 1) AS alone,
        10 * greatest(of_history, 1) ** 0.75 AS prior
    FROM tokens, totals
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(*) FILTER (of_token > 0) AS n_known,
    n AS train_tokens,
    sum(log10(alone)) AS base_score,
    sum(log10((of_pair + prior * alone) / (of_history + prior))) AS score
FROM counted
GROUP BY doc_id, held_out, n
