WITH classed AS (
    SELECT run_no, CASE
        WHEN min(run_no) OVER (PARTITION BY id) < run_no THEN 'reread'
        WHEN min(run_no) OVER (PARTITION BY paper_id) < run_no THEN 'revised'
        ELSE 'new'
    END AS class
    FROM (SELECT DISTINCT run_no, paper_id, id FROM keyed_feed)
)
SELECT run_no, count(*) AS distinct_ids, count(*) FILTER (class = 'new') AS new_ids,
    count(*) FILTER (class = 'revised') AS revised_ids,
    count(*) FILTER (class = 'reread') AS reread_ids, reread_ids / distinct_ids AS reread_share
FROM classed
GROUP BY run_no
