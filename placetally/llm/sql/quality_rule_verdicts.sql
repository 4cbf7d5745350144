WITH worded AS (
    SELECT doc_id, nullif(lower(trim(source)), '') AS host, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS passage
    FROM worded
), repeated AS (
    SELECT doc_id, place FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS any_failed
    FROM worded LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS docs, avg(any_failed::INT) AS rate FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_samp(rate) OVER () AS spread, avg(1 / docs) OVER () AS noise FROM hosts
), verdicts AS (
    SELECT host,
        CASE WHEN spread > 0 AND noise < 1 THEN (spread / (mean * (1 - mean)) - noise) / (1 - noise) END AS excess,
        CASE WHEN excess > 0 THEN least(greatest(1 / excess - 1, 2), 1000) ELSE 1000 END AS strength,
        (rate * docs + mean * strength) / (docs + strength) AS host_failure_rate,
        least(host_failure_rate, rate) > 0.5 AS failed
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND failed IS NOT TRUE AS kept, host, host_failure_rate, failed IS TRUE AS host_failed
FROM measured LEFT JOIN verdicts USING (host)
