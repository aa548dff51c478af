-- Each page's payload size and base32 SHA-1, and the first page with the same payload.
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS hex_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    -- Five hexadecimal digits make four base32 ones.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            (('0x' || substr(hex_digest, place // 4 * 5 + 1, 5))::INT >> (15 - place % 4 * 5)) % 32 + 1
        ]
        FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
