-- DuckDB: each language's 2,000 best collocations, from a plain count of every phrase of up to five words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), placed AS (
    SELECT lang, piece_no, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM (SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), ahead AS (
    SELECT lang, [word, lead(word, 1) OVER piece, lead(word, 2) OVER piece, lead(word, 3) OVER piece,
                  lead(word, 4) OVER piece] AS words
    FROM placed
    WINDOW piece AS (PARTITION BY piece_no ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, size, concat_ws(' ', words[1], words[2], words[3], words[4], words[5]) AS phrase, count(*) AS f
    FROM (SELECT lang, size, words[:size] AS words FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS size FROM ahead))
    WHERE words[size] IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS MATERIALIZED (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE size > 1 AND f >= 100
), enclosed AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM candidates, unnest(range(1, size)) firsts(i), unnest(range(i + 1, size + 1)) lasts(j)
    WHERE j - i + 1 < size
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, words, a, n, unnest(range(1, size)) AS k
    FROM candidates JOIN totals USING (lang) LEFT JOIN enclosed USING (lang, phrase)
    WHERE coalesce(longer, 0) < a
), scored AS (
    SELECT c.lang, c.phrase, a, head.f AS l, tail.f AS r, n,
           CAST(CAST(a AS HUGEINT) * n * 1000 // (CAST(head.f AS HUGEINT) * tail.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
