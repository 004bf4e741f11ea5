-- Every measure and rule for every document, without a cascade. Needs distinct ids, and no more
-- labels than the blocklist's sample takes. Labelled copies are found by all their shingles here, and the
-- smallest id stands for them, so that choice must not change a verdict.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (SELECT * FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
),
plain_words AS (
    SELECT doc_id, lower(regexp_replace(unnest(words), '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS word FROM texts
),
labelled AS (
    SELECT doc_id, toxic = 1 AS is_toxic FROM labels JOIN texts USING (doc_id) WHERE toxic IS NOT NULL
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (
        SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts JOIN labelled USING (doc_id)
    )
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(size - 4, 1)
),
originals AS (
    SELECT doc_id, is_toxic
    FROM (SELECT doc_id, min(doc_id) OVER (PARTITION BY shingle) AS first_id FROM shingles) JOIN labelled USING (doc_id)
    GROUP BY doc_id, is_toxic
    HAVING 2 * count_if(doc_id = first_id) > count(*)
),
totals AS (SELECT count_if(is_toxic) AS n_toxic, count_if(NOT is_toxic) AS n_others FROM originals),
stems AS (
    SELECT doc_id, word, times,
        unnest([word || ' '] || [word[:size] FOR size IN range(3, 9) IF size <= length(word)]) AS stem
    FROM (SELECT doc_id, word, count(*) AS times FROM plain_words WHERE word <> '' GROUP BY ALL)
),
uses AS (SELECT doc_id, is_toxic::INT AS toxic, stem, count(*) AS own FROM stems JOIN originals USING (doc_id) GROUP BY ALL),
evidence AS (
    SELECT stem, sum(toxic) AS support, sum(own * toxic) AS toxic_uses, sum(own * (1 - toxic)) AS other_uses
    FROM uses
    GROUP BY stem
),
held_out AS (
    SELECT doc_id, word, times, max(support - toxic) AS support
    FROM stems JOIN uses USING (doc_id, stem) JOIN evidence USING (stem), totals
    WHERE (toxic_uses - own * toxic) * (n_others + 1) >= 20 * (other_uses - own * (1 - toxic) + 1) * n_toxic
    GROUP BY doc_id, word, times
),
trials AS (
    SELECT doc_id, is_toxic, size, least_support, coalesce(sum(times) FILTER (support >= least_support), 0) AS hits
    FROM originals JOIN (SELECT doc_id, len(words) AS size FROM texts) USING (doc_id) LEFT JOIN held_out USING (doc_id),
        (SELECT unnest([2, 3, 4, 5, 8, 12, 20]) AS least_support)
    GROUP BY doc_id, is_toxic, size, least_support
),
setting AS (
    SELECT least_support, fewest, density
    FROM trials, (SELECT unnest([3, 2]) AS fewest), (SELECT unnest([2, 1, 0.5, 0.25, 0.125, 0]) AS density)
    GROUP BY least_support, fewest, density
    ORDER BY count_if((hits >= fewest AND 100 * hits >= density * size) <> is_toxic),
        least_support DESC, fewest DESC, density DESC
    LIMIT 1
),
blocklist AS (
    SELECT stem
    FROM evidence, totals, setting
    WHERE n_others > 0 AND support >= least_support AND toxic_uses * (n_others + 1) >= 20 * (other_uses + 1) * n_toxic
),
blocked AS (
    SELECT doc_id, sum(times) AS hits
    FROM (SELECT DISTINCT doc_id, word, times FROM stems JOIN blocklist USING (stem))
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 10 * n_symbols <= n_words
        AND (hits >= fewest AND 100 * hits >= density * n_words) IS NOT TRUE
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words
        AND 5 * len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= 4 * n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN blocked USING (doc_id) LEFT JOIN setting ON true
