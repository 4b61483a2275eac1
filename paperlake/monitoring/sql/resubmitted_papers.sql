WITH signed AS (
    SELECT paper_id, published_ts, author,
        regexp_replace(lower(title), '[\t-\r\x1c-\x1f\x85\pZ]', '', 'g') AS plain_title
    FROM papers JOIN signatures USING (paper_id)
    WHERE has_title AND published_ts IS NOT NULL
)
SELECT p.paper_id, o.paper_id AS original_id,
    (p.published_ts::DATE - o.published_ts::DATE)::INTEGER AS days_between
FROM signed p JOIN signed o USING (plain_title, author)
WHERE (o.published_ts, o.paper_id) < (p.published_ts, p.paper_id)
QUALIFY row_number() OVER (PARTITION BY p.paper_id ORDER BY o.published_ts, o.paper_id) = 1
