"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"[^\x20\x09-\x0D]+"

EXACT_DUPLICATE_GROUPS = f"""
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY text)"""

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, text, regexp_extract_all(text, '{_WORD}') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_WORD}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([len(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words, len(lines) AS n_lines,
        len([1 FOR word IN words IF regexp_full_match(word, '[^a-z]*[A-Z][^a-z]*')]) AS n_upper_words,
        len([1 FOR word IN words IF regexp_matches(word, '[^0-9[:punct:]]')]) AS n_letter_words,
        len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣▪]')]) AS n_bullet_lines,
        len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, [
        n_words < 50, 2 * n_repeat_words > n_words, 5 * n_symbols > n_words, 10 * n_upper_words > 3 * n_words,
        10 * n_dup_lines > 3 * n_lines, 5 * n_letter_words < 4 * n_words,
        word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 10 * n_bullet_lines > 9 * n_lines,
        10 * n_ellipsis_lines > 3 * n_lines]::INT[] AS failed
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, list_sum(failed[:2]) > 0 AS base_failed,
    list_sum(failed[:4]) = 0 AND list_sum(failed[5:]) <= 1 AS kept,
    n_lines, n_upper_words, n_letter_words, n_bullet_lines, n_ellipsis_lines,
    list_sum([failed[bit + 1] << bit FOR bit IN range(len(failed))])::BIGINT AS failure_bits
FROM judged"""
