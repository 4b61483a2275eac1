WITH parts AS (
    SELECT record_no, id, published, unnest(regexp_extract(
        published,
        '^[ \t\r\n]*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)?[ \t\r\n]*$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ))
    FROM feed
    WHERE fault = 'invalid_published_date'
),
instants AS (
    SELECT *, ('0' || hours)::INTEGER * 60 + ('0' || minutes)::INTEGER AS shift,
        try_cast(day || ' ' || coalesce(nullif(clock, ''), '00:00:00') AS TIMESTAMP)
            + to_minutes(CASE WHEN sign = '-' THEN shift ELSE -shift END) AS utc
    FROM parts
)
SELECT record_no, id, published,
    CASE
        WHEN shift <= 18 * 60 AND day >= '0001' AND year(utc) BETWEEN 1 AND 9999
        THEN replace(utc::VARCHAR, ' ', 'T') || 'Z'
    END AS repaired_published,
    repaired_published IS NOT NULL AS released
FROM instants
