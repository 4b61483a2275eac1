WITH sound AS (
    SELECT * FROM feed WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no, record_no) = 1
)
SELECT f.record_no, f.run_no, f.id,
    CASE
        WHEN NOT f.has_id THEN 'no_id'
        WHEN s.id IS NULL THEN 'outstanding'
        WHEN s.run_no > f.run_no THEN 'recovered'
        ELSE 'already_had'
    END AS status,
    s.record_no AS sound_record_no, s.run_no AS sound_run_no
FROM feed f LEFT JOIN sound s ON s.id = f.id
WHERE f.fault IS NOT NULL
