"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""

_WORDS_CTE = r"""
split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list
    FROM documents),
words AS (
    SELECT number, doc_id, len(list) AS n_words, unnest(list) AS word,
        generate_subscripts(list, 1) AS position
    FROM split)
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT *, CASE WHEN position + 49 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) END AS run
    FROM words),
judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM windows),
covered AS (
    SELECT number, position, word, coalesce(bool_or(repeats) OVER (
        PARTITION BY number ORDER BY position ROWS 49 PRECEDING), false) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
        AS kept_sha256
FROM split LEFT JOIN covered USING (number)
GROUP BY number, doc_id
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY position <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))),
reached (doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id)
SELECT doc_id, min(partner) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    min(partner) = doc_id AS kept
FROM reached GROUP BY doc_id
"""
