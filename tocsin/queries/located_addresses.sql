-- Every address of the logs that lies in a range, with its location.
WITH addresses AS (
    SELECT ip, TRY_CAST(string_split(ip, '.') AS BIGINT[]) AS parts
    FROM (SELECT ip FROM archived_records UNION SELECT ip FROM ban_log)
    WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
)
SELECT ip, concat(country, ',', region, ',', city) AS location
FROM addresses
JOIN ip_ranges ON ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4] BETWEEN lo AND hi
WHERE list_max(parts) <= 255
