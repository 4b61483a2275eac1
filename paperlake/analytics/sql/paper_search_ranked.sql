WITH documents AS (
    SELECT paper_id,
        regexp_extract_all(lower(concat(title, ' ', summary)), '[\pL\p{Nd}]+') AS words,
        len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS n
    FROM stored_papers
),
postings AS (
    SELECT paper_id, word, relative_length, n, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT paper_id, relative_length, n, unnest(words) AS word FROM documents)
    GROUP BY paper_id, word, relative_length, n
),
terms AS (
    SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\pL\p{Nd}]+')) AS word
    FROM phrases
),
scores AS (
    SELECT phrase, paper_id, sum(
        ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))
    ) AS score
    FROM terms JOIN postings USING (word)
    GROUP BY ALL
)
SELECT phrase,
    row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, paper_id)::INTEGER
        AS rank_no,
    paper_id, score
FROM scores
QUALIFY rank_no <= 20
