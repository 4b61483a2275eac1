SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(back) AS window_start,
    count(*) AS total_input,
    count(*) FILTER (missing <> '') AS missing_fields,
    count(*) FILTER (fault = 'invalid_published_date') AS invalid_date,
    count(fault) / count(*) AS fault_rate,
    5 * count(fault) > count(*) AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM feed)
GROUP BY window_start
