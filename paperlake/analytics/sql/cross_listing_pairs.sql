WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS size
    FROM (
        SELECT DISTINCT paper_id, unnest(list_append(categories, primary_category)) AS category
        FROM stored_papers
    )
    WHERE regexp_matches(category, '[^\t-\r\x1c-\x1f\x85\pZ]')
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS paper_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT paper_id) FROM listed) / (a.size * b.size) AS lift
FROM listed a JOIN listed b ON a.paper_id = b.paper_id AND a.category < b.category
GROUP BY a.category, b.category, a.size, b.size
