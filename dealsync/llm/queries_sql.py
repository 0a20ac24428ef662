"""Brute-force DuckDB SQL reference implementations of the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from dealsync.llm.shingles import ALPHANUMERIC_WORD_PATTERN, WORD_PATTERN


def _shingles(words: str) -> str:
    starts = f"range(1, greatest(len({words}) - 4, least(len({words}), 1)) + 1)"
    return f"list_distinct([array_to_string({words}[i:i + 4], ' ') FOR i IN {starts}])"


SUBSTRING_DEDUP = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS n FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)),
    starts AS (
        SELECT *,
               n = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS again
        FROM windows),
    judged AS (
        SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

BENCHMARK_DECONTAMINATION = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(lower(text), '{ALPHANUMERIC_WORD_PATTERN}') AS words FROM documents),
    items AS (
        SELECT DISTINCT item_id, regexp_extract_all(lower(text), '{ALPHANUMERIC_WORD_PATTERN}') AS words
        FROM benchmark),
    wanted AS (
        SELECT item_id, unnest({_shingles("words")}) AS shingle, len({_shingles("words")}) AS size
        FROM items WHERE len(words) >= 3),
    held AS (
        SELECT DISTINCT doc_id, unnest(flatten([
            [array_to_string(words[i:i + more], ' ') FOR i IN range(1, len(words))]
            FOR more IN [2, 3, 4]])) AS shingle
        FROM texts),
    leaks AS (
        SELECT doc_id, item_id, count(*) / size AS containment FROM held JOIN wanted USING (shingle)
        GROUP BY doc_id, item_id, size HAVING containment >= 0.5)
    SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
           first(item_id ORDER BY containment DESC, item_id) AS item_id,
           coalesce(max(containment), 0) AS containment
    FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id"""

NEAR_DEDUP = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '{WORD_PATTERN}') AS words
        FROM documents),
    sets AS (SELECT doc_id, {_shingles("words")} AS shingles, len(shingles) AS size FROM texts),
    held AS (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
    FROM sets JOIN reach USING (doc_id) GROUP BY doc_id, size"""

_TERMS_SQL = rf"""unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

LEXICAL_SEARCH = f"""
    WITH postings AS (
        SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents)
        GROUP BY ALL),
    norms AS (
        SELECT doc_id, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
        FROM postings GROUP BY doc_id),
    weights AS (
        SELECT term,
               floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1))) AS w
        FROM postings GROUP BY term),
    scores AS (
        SELECT item_id, doc_id,
               sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
        FROM (SELECT item_id, {_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
        JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
        GROUP BY item_id, doc_id HAVING score > 0)
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores QUALIFY rank <= 20"""
