WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Five hexadecimal digits make four letters of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
