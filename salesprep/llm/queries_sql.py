"""DuckDB reference implementations of the parts of the corpus queries that SQL can express."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"
_LOWER_CASED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Full output of link_similar_documents, computed by comparing all pairs that share a shingle.
SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes AS a ON a.doc_id = shared.doc_id JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL"""

# The columns of judge_documents that do not depend on learned rules.
BASE_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS first_word, unnest([
        array_to_string(words[i:i + 7], ' ') FOR i IN generate_series(1, len(words) - 7)
    ]) AS content
    FROM split),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(generate_series(first_word, first_word + 7)) AS word FROM repeated)
    GROUP BY ALL)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

# The columns of mix_documents that do not depend on targets.
SOURCE_SIZES = f"""
SELECT doc_id, len(regexp_extract_all({_TEXT}, {_WORD})) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""
