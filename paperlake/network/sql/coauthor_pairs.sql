SELECT a.author AS author_a, b.author AS author_b, count(*) AS paper_count,
    sum(1 / (a.team_size - 1)) AS strength,
    min(published_ts) AS first_published, max(published_ts) AS last_published
FROM signatures a JOIN signatures b USING (paper_id) JOIN papers USING (paper_id)
WHERE a.author < b.author
GROUP BY ALL
HAVING count(*) >= 2
