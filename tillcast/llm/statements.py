"""Reference DuckDB SQL for some corpus plans, used by the tests to verify results. Not designed to scale."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE word_lists AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total FROM word_lists
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(total - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

RULE_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source, count(*)::DOUBLE AS size, count_if(base_failed)::DOUBLE AS failures
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT sum(failures) / sum(size) AS mean,
        CASE WHEN count(*) BETWEEN 2 AND sum(size) - 1 AND mean > 0 AND mean < 1 THEN
            ((sum(failures * failures / size) - sum(failures) * mean) / (mean * (1 - mean)) - (count(*) - 1))
            / (sum(size) - sum(size * size) / sum(size) - (count(*) - 1))
        ELSE 0 END AS correlation,
        1 / least(greatest(correlation, 1e-4), 0.5) - 1 AS strength
    FROM hosts
), verdicts AS (
    SELECT source, (failures + mean * strength) / (size + strength) AS host_rate,
        host_rate > 0.5 AND host_rate - 2 * sqrt(host_rate * (1 - host_rate) / (size + strength + 1)) > mean AS rejected
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND rejected IS NOT TRUE AS kept, host_rate
FROM measured LEFT JOIN verdicts USING (source)
"""
