"""Reference DuckDB SQL for the corpus jobs, for corpora that fit on one machine.

The queries read views named `documents`, `pages` and `benchmark`, whose ids must be unique.
They use brute force and share no logic with the operators, so they can validate the operators'
output. Columns specific to an operator's algorithm are omitted.
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NON_SPACE = r"[^\x20\x09-\x0D]"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _build_ngrams_sql(
    table: str, id_col: str, text_expr: str, char_class: str, n: int
) -> str:
    """Build SQL that returns each word's position (`place`) and n-gram (`run`, up to `n` words)."""
    return f"""
    SELECT {id_col}, place,
        list(word) OVER (
            PARTITION BY {id_col} ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING
        ) AS run
    FROM (
        SELECT {id_col}, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT {id_col}, regexp_extract_all({text_expr}, '{char_class}+') AS words FROM {table}))"""


QUALITY_MEASURES = f"""
WITH runs AS ({_build_ngrams_sql("documents", "doc_id", "text", _NON_SPACE, 3)}),
repeats AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 3
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeats) GROUP BY doc_id),
parts AS (
    SELECT doc_id, regexp_extract_all(text, '{_NON_SPACE}+') AS words,
        regexp_extract_all(text, '[#*$%&|<>]') AS symbols,
        [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '{_NON_SPACE}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
places AS (
    SELECT doc_id, place, content[place + 1 : place + 100] AS ahead
    FROM (SELECT doc_id, content, unnest(range(octet_length(content))) AS place FROM texts)),
judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS digits, octet_length(ahead) = 100
        AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM places),
marked AS (
    SELECT doc_id, place, digits,
        bool_or(is_repeat) OVER (in_text ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (in_text ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows
    FROM judged WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE runs AS ({_build_ngrams_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_SPACE, 5)}),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM runs WHERE len(run) = 5 OR place = 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_VERDICTS = f"""
WITH rules(ruling, domain, prefix) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, {_LOWERCASE_TEXT_SQL} AS host, path
    FROM (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS text,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages))
SELECT page_id, host, path, domain || prefix AS rule,
    CASE WHEN ruling IS NOT NULL THEN ruling
        WHEN list_has_any(regexp_split_to_array(host, '[^a-z]+'), [
            'casino', 'bet', 'bets', 'betting', 'poker', 'slots', 'adult', 'porn', 'xxx', 'escort',
            'pills', 'viagra', 'spam', 'ads', 'adserver']) THEN 'block'
        ELSE 'allow' END AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

LICENSE_NAME_PLACES = f"""
WITH runs AS ({_build_ngrams_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 3)}),
named AS (
    SELECT doc_id, place,
        CASE WHEN run[:2] = ['mit', 'license'] THEN 'mit'
            WHEN run[:2] = ['apache', 'license'] THEN 'apache'
            WHEN run = ['general', 'public', 'license'] THEN 'gpl' END AS name
    FROM runs)
SELECT doc_id, count(place) AS n_words, count(name) AS n_base,
    min(place) FILTER (name IS NOT NULL) AS first_word,
    max(place) FILTER (name IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM documents LEFT JOIN named USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH runs AS MATERIALIZED ({_build_ngrams_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 13)}),
item_runs AS ({_build_ngrams_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 13)}),
windows AS (
    SELECT item_id::VARCHAR AS item, run AS words FROM item_runs WHERE len(run) = 13 OR place = 0),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(words))) AS place
    FROM runs JOIN windows ON run[1] = words[1] AND run[:len(words)] = words)
SELECT doc_id, count(DISTINCT place) AS n_words,
    count(DISTINCT place) FILTER (item IS NOT NULL) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents LEFT JOIN runs USING (doc_id) LEFT JOIN hits USING (doc_id, place) GROUP BY doc_id
"""
