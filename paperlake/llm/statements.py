"""Reference SQL, in the DuckDB dialect, that tests use to validate query results."""

# Bytes are processed as pairs of hex digits, in blocks so that no row holds an entire text.
EXACT_REPEAT_REMOVAL_SQL = """
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), blocks AS (
    SELECT doc_id, origin, substr(digits, 2 * origin + 1, 2 * 399) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 200)) AS origin FROM texts)
), places AS (
    SELECT doc_id, origin + step AS place, substr(digits, 2 * step + 1, 2) AS byte,
        CASE WHEN strlen(digits) >= 2 * (step + 200)
            THEN md5_number(substr(digits, 2 * step + 1, 400)) END AS string
    FROM (SELECT *, unnest(range(least(200, strlen(digits) // 2))) AS step FROM blocks)
), starts AS (
    SELECT *, count(string) OVER (PARTITION BY string) > 1 AS is_repeated FROM places
), bytes AS (
    SELECT *, bool_or(is_repeated) OVER (in_text ROWS 199 PRECEDING) AS is_removed,
        bool_or(is_repeated) OVER (in_text ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS goes_on
    FROM starts
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND goes_on IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id, n_bytes
"""

ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]
            FOR place IN range(1, 160, 5)],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to,
    replace(replace(coalesce(url, 'about:blank'), chr(13), '%0D'), chr(10), '%0A') AS url
FROM captures
"""
