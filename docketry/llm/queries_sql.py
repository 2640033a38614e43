"""DuckDB equivalents of the queries in ``queries`` that can be expressed in SQL. Each reads a ``documents`` view."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = r"""
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT *, len(shingles) AS size,
        CASE WHEN size = 0 THEN doc_id ELSE min(doc_id) OVER (PARTITION BY shingles) END AS class_id
    FROM (
        SELECT doc_id, list_sort(list_distinct(list_transform(
            range(greatest(len(words) - 3, least(len(words), 1))),
            lambda skipped: array_to_string(words[skipped + 1:skipped + 4], ' ')))) AS shingles
        FROM (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents))),
members AS MATERIALIZED (SELECT class_id, size, unnest(shingles) AS shingle FROM sets WHERE doc_id = class_id),
links AS MATERIALIZED (
    SELECT one.class_id, other.class_id AS neighbour
    FROM members AS one JOIN members AS other USING (shingle)
    WHERE one.class_id <> other.class_id AND 100 * least(one.size, other.size) >= 85 * greatest(one.size, other.size)
    GROUP BY one.class_id, other.class_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT class_id, class_id AS origin FROM sets
    UNION SELECT neighbour, origin FROM reached JOIN links USING (class_id))
SELECT doc_id, size AS n_shingles, component_id, class_id
FROM sets JOIN (SELECT class_id, min(origin) AS component_id FROM reached GROUP BY class_id) USING (class_id)"""

REPEATED_PASSAGES = f"""
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents)),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT doc_id, word, place, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""
