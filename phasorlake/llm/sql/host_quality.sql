WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS spelled
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE spelled IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        host
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS host_docs, count(*) FILTER (base_failed) AS host_failures
    FROM measured WHERE host IS NOT NULL GROUP BY host
), moments AS (
    SELECT avg(host_failures / host_docs) AS mean, var_samp(host_failures / host_docs) AS spread,
        avg(1 / host_docs) AS chance
    FROM hosts
), fitted AS (
    SELECT spread IS NOT NULL AND chance < 1 AND mean > 0 AND mean < 1 AS is_fit,
        (spread / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
        if(is_fit, 1 / least(greatest(correlation, 1e-6), 1 / 3) - 1, 2) AS strength,
        if(is_fit, mean, 0.5) AS centre
    FROM moments
), verdicts AS (
    SELECT hosts.*, (host_failures + centre * strength) / (host_docs + strength) AS host_rate
    FROM hosts, fitted
)
SELECT measured.* EXCLUDE (host), NOT base_failed AND (host_rate > 0.5) IS NOT TRUE AS kept,
    host, host_docs, host_failures, host_rate, (host_rate > 0.5) IS TRUE AS host_rejected
FROM measured LEFT JOIN verdicts USING (host)
