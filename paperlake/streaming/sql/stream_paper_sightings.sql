SELECT paper_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    first(run_no ORDER BY fetched_at, record_no) AS first_run_no,
    count(*) AS deliveries, max(version_no) AS top_version
FROM keyed_feed
GROUP BY paper_id
