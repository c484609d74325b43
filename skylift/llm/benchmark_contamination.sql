WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {{normalised_words}} AS item_words,
        least(len(item_words), 13) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width, item_words[first : first + width - 1] AS phrase
    FROM items, range(1, len(item_words) - width + 2) starts(first)
    WHERE width > 0
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {{normalised_words}} AS text_words FROM documents
),
places AS (
    SELECT row_id, first,
        list(word) OVER (
            PARTITION BY row_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS ahead
    FROM (
        SELECT row_id, unnest(text_words) AS word, generate_subscripts(text_words, 1) AS first
        FROM texts
    )
),
hits AS (
    SELECT row_id,
        len(list_distinct(flatten(list(range(first, first + width))))) AS hit_words,
        list_sort(list_distinct(list(item_id))) AS item_ids
    FROM places JOIN windows ON ahead[1] = phrase[1] AND ahead[1 : width] = phrase
    GROUP BY row_id
)
SELECT doc_id, len(text_words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
