"""DuckDB reference queries for corpus metrics, used in tests to validate the Spark results."""

TEXT_MEASURES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, word, lead(word, 1) OVER later AS second, lead(word, 2) OVER later AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n_words, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * n_repeat_words > 50 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[place:place + 9] AS wanted
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items WHERE len(words) > 0)
),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
        AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
found AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(wanted)) FROM windows)) AS width FROM runs)
    JOIN windows ON run[1:width] = wanted AND width = len(wanted)
),
summed AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM found GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(summed.items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits IS NOT NULL AS contaminated
FROM texts LEFT JOIN summed USING (doc_id)
"""
