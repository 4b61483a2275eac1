WITH titles AS (
    SELECT date_trunc('quarter', published_ts)::DATE AS quarter_start,
        list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+')) AS words
    FROM papers WHERE published_ts IS NOT NULL
),
quarters AS (SELECT quarter_start, count(*) AS size FROM titles GROUP BY ALL),
counts AS (
    SELECT quarter_start, word, count(*) AS papers
    FROM (SELECT quarter_start, unnest(words) AS word FROM titles) GROUP BY ALL
),
gains AS (
    SELECT c.quarter_start, c.word, c.papers AS paper_count,
        coalesce(e.papers, 0) AS previous_count,
        paper_count * p.size - previous_count * q.size AS numerator,
        paper_count / q.size - previous_count / p.size AS share_gain
    FROM counts c
    JOIN quarters q ON q.quarter_start = c.quarter_start
    JOIN quarters p ON p.quarter_start = c.quarter_start - INTERVAL 3 MONTHS
    LEFT JOIN counts e ON e.quarter_start = p.quarter_start AND e.word = c.word
)
SELECT quarter_start,
    row_number() OVER (PARTITION BY quarter_start ORDER BY numerator DESC, word)::INTEGER
        AS rank_no,
    word, paper_count, previous_count, share_gain
FROM gains
WHERE numerator > 0
QUALIFY rank_no <= 20
