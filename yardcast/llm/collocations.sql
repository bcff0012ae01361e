-- The default ranking of collocations, stated in DuckDB's SQL for the tests to compare with.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), suffixes AS (
    SELECT lang, unnest([words[i:i + 3] FOR i IN range(1, len(words) + 1)]) AS words FROM pieces
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang,
            unnest([array_to_string(words[:k], ' ') FOR k IN range(1, len(words) + 1)]) AS phrase
        FROM suffixes)
    GROUP BY lang, phrase
    HAVING count(*) >= 30
), insides AS (
    SELECT lang, f, array_to_string(words[i:j], ' ') AS phrase
    FROM counts, (VALUES (1, 2), (2, 3), (3, 4), (1, 3), (2, 4)) AS spans(i, j)
    WHERE j <= len(words) AND j - i + 1 < len(words)
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM counts
    WHERE NOT EXISTS (
        FROM insides
        WHERE insides.lang = counts.lang AND insides.phrase = counts.phrase
            AND 100 * insides.f::HUGEINT >= 80 * counts.f::HUGEINT)
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r,
        (2000000 * a::HUGEINT // (l::HUGEINT + r))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
