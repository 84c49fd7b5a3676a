"""Brute-force DuckDB reference SQL for the exact queries, without banding, prefix filtering or seeds.

Intended for validating those queries on small tables with unique ids and ASCII-only URLs.
"""

import string
import zlib

from shelfstats.llm.licenses import PHRASES, TEMPLATES, template_tokens
from shelfstats.llm.words import IDEOGRAPHS

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_UNICODE_WORD_PATTERN = r"'[\p{L}\p{M}\p{N}]+'"
_ASCII_DELIMITED_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_PHRASES = ", ".join(f"('{label}', '{phrase}')" for label, phrase in PHRASES.items())
_TEMPLATES = ", ".join(
    repr((label, sorted(template_tokens(text))))
    for label in TEMPLATES
    for text in TEMPLATES[label]
)
_IDEOGRAPH_RANGES = "".join(
    rf"\x{{{low:X}}}-\x{{{high:X}}}" for low, high in IDEOGRAPHS
)
_SPLIT_IDEOGRAPHS_SQL = rf"regexp_replace(text, '[{_IDEOGRAPH_RANGES}]', ' \0 ', 'g')"
# CRC-32 lookup table: the CRC of each byte value, with an initial value of 0 and no final XOR.
_CRC_TABLE = [zlib.crc32(bytes([byte]), 0xFFFFFFFF) ^ 0xFFFFFFFF for byte in range(256)]


def _build_words_sql(table: str, key: str, text_expr: str, pattern: str) -> str:
    """Build a query that explodes each text into one row per ``word``, with its zero-based position in ``place``."""
    subquery = f"SELECT {key}, regexp_extract_all({text_expr}, {pattern}) AS words FROM {table}"
    return f"SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM ({subquery})"


DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE words AS ({_build_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _WHITESPACE_WORD_PATTERN)}),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR lead(word, 3) OVER own IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

RULE_VERDICTS_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", "text", _WHITESPACE_WORD_PATTERN)}),
windows AS (
    SELECT *, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (SELECT *, count(three) OVER (PARTITION BY doc_id, three) > 1 AS starts_repeat FROM windows),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated
    FROM repeats),
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (repeated) AS n_repeat_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id),
by_line AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WHITESPACE_WORD_PATTERN})] AS own,
           coalesce(lower(nullif(regexp_extract(source, '//(?:[^/@]*@)?([^/:?#]+)', 1), '')), source) AS host
    FROM documents),
measured AS (
    SELECT *, len(own) - len(list_distinct(own)) AS n_dup_lines,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR n_symbols > 0.25 * n_words OR n_dup_lines > 0.7 * len(own)
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM by_word JOIN by_line USING (doc_id)),
hosts AS (SELECT host, count(*) AS n, avg(failed::INT) AS rate FROM measured WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT avg(rate) AS mean, avg(1 / n) AS chance,
           (var_pop(rate) / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
           if(var_pop(rate) = 0 OR chance = 1, 1000, greatest(1 / greatest(correlation, 1 / 1001) - 1, 2)) AS weight
    FROM hosts),
verdicts AS (
    SELECT host, (n * rate + mean * weight) / (n + weight) AS host_failure_rate,
           1 - host_failure_rate < 0.5 * (1 - mean) AS rejected
    FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND rejected IS NOT TRUE AS kept, host, host_failure_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (host)
"""

LICENSE_LABELS_SQL = rf"""
WITH words AS ({_build_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ASCII_DELIMITED_WORD_PATTERN)}),
onward AS (
    SELECT *, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, '') AS three
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
named AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word, list(DISTINCT label) AS base
    FROM onward JOIN (VALUES {_PHRASES}) phrases(label, phrase) ON starts_with(three, phrase || ' ')
    GROUP BY doc_id),
blocks AS (
    SELECT doc_id, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS block
    FROM (SELECT doc_id, regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.!?][\x20\x09-\x0D]|\n[\x20\t\r]*\n') AS parts
          FROM documents)),
present AS (
    SELECT DISTINCT doc_id, block, unnest([word, word || ' ' || following]) AS token
    FROM (SELECT *, lead(word) OVER (PARTITION BY doc_id, block ORDER BY place) AS following
          FROM ({_build_words_sql("blocks", "doc_id, block", "sentence", _ASCII_DELIMITED_WORD_PATTERN)}))),
templates(label, tokens) AS (VALUES {_TEMPLATES}),
matches AS (
    SELECT doc_id, block, label, list(token) FILTER (token NOT LIKE '% %') AS shared, count(*) / len(tokens) AS score
    FROM present JOIN (SELECT *, unnest(tokens) AS token FROM templates) USING (token)
    GROUP BY doc_id, block, label, tokens
    HAVING 100 * count(*) >= 90 * len(tokens)),
matched AS (
    SELECT doc_id, list(label) AS own, max(score) AS score
    FROM matches AS one
    WHERE NOT EXISTS (
        FROM matches AS other
        WHERE other.doc_id = one.doc_id AND other.block = one.block AND list_has_all(other.shared, one.shared)
              AND (len(other.shared) > len(one.shared) OR other.score > one.score))
    GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ASCII_DELIMITED_WORD_PATTERN})) AS n_words,
       coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(array_to_string(list_sort(base), ','), '') AS base_labels,
       coalesce(array_to_string(list_sort(list_distinct(list_concat(base, own))), ','), '') AS labels,
       coalesce(score, 0) AS score
FROM documents LEFT JOIN named USING (doc_id) LEFT JOIN matched USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", _SPLIT_IDEOGRAPHS_SQL, _UNICODE_WORD_PATTERN)}),
items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size, least(greatest(ceil(4 * size / 5), 8), 13, size) AS needed
    FROM ({_build_words_sql("benchmark", "item_id", _SPLIT_IDEOGRAPHS_SQL, _UNICODE_WORD_PATTERN)})),
equal AS NOT MATERIALIZED (
    SELECT doc_id, item_id, size, needed, items.place - words.place AS shift, words.place
    FROM words JOIN items ON lower(words.word) = lower(items.word)),
alignments AS (SELECT doc_id, item_id, shift FROM equal GROUP BY ALL HAVING count(*) >= min(needed)),
windows AS (
    SELECT *, count(*) OVER (
        PARTITION BY doc_id, item_id, shift ORDER BY place RANGE BETWEEN CURRENT ROW AND 17 FOLLOWING) AS ahead
    FROM equal SEMI JOIN alignments USING (doc_id, item_id, shift)),
agreeing AS (
    SELECT * FROM windows
    QUALIFY bool_or(ahead >= needed) OVER (PARTITION BY doc_id, item_id, shift ORDER BY place RANGE 17 PRECEDING)),
found AS (SELECT doc_id, item_id, size, count(DISTINCT place) AS n_words FROM agreeing GROUP BY ALL)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       coalesce(max(n_words), 0) AS agreeing_words, first(item_id ORDER BY n_words DESC, item_id) AS item_id,
       first(size ORDER BY n_words DESC, item_id) AS item_words
FROM documents LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           nullif(min(page_id) FILTER (strlen(html) >= 100) OVER (PARTITION BY html), page_id) AS refers_to,
           regexp_extract(lower(url), '//(?:www\d*\.)?([^/?#:]+)(?::80|:443)?/?([^?#]*?)/?(?:\?([^#]*))?(?:#|$)',
                          ['host', 'path', 'query']) AS parts
    FROM pages),
keyed AS (
    SELECT *, array_to_string(list_reverse(string_split(parts.host, '.')), ',') || ')/' || parts.path
              || if(parts.query = '', '', '?' || array_to_string(list_sort(string_split(parts.query, '&')), '&')) AS key
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       coalesce(key, 'about:blank') AS url_key, row_number() OVER (ORDER BY url_key, page_id) - 1 AS position,
       row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_no
FROM keyed
"""

IMPORTANCE_DRAWS_SQL = f"""
WITH words AS ({_build_words_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ASCII_DELIMITED_WORD_PATTERN)}),
wanted AS ({_build_words_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ASCII_DELIMITED_WORD_PATTERN)}),
spellings AS (
    SELECT word, count(doc_id) AS usual, count(item_id) AS wanted,
           [('0x' || byte)::BIGINT FOR byte IN regexp_extract_all(hex(word), '..')] AS bytes
    FROM (FROM words UNION ALL BY NAME FROM wanted) GROUP BY word),
buckets AS (
    SELECT *, xor(4294967295, list_reduce(
        [4294967295] || bytes, lambda crc, byte: xor(crc >> 8, {_CRC_TABLE}[(xor(crc, byte) & 255) + 1])
    )) % 10000 AS bucket
    FROM spellings),
gains AS (
    SELECT word, floor(1000 * ln((sum(wanted) OVER own + 1)::DOUBLE * (sum(usual) OVER () + 10000)
                                 / ((sum(usual) OVER own + 1)::DOUBLE * (sum(wanted) OVER () + 10000))))::BIGINT AS gain
    FROM buckets WINDOW own AS (PARTITION BY bucket)),
scored AS (
    SELECT doc_id, count(word) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS lot,
           weight + floor(-1000 * ln(-ln((lot + 0.5) / 2 ** 32)))::BIGINT AS score
    FROM documents LEFT JOIN (words JOIN gains USING (word)) USING (doc_id) GROUP BY doc_id)
SELECT * EXCLUDE (lot),
       CASE WHEN n_features >= 20 AND row_number() OVER best <= count(*) OVER alike // 10
            THEN row_number() OVER best END AS rank
FROM scored WINDOW alike AS (PARTITION BY n_features >= 20), best AS (alike ORDER BY score DESC, doc_id)
"""
