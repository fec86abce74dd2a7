WITH surging AS (
    SELECT child_app, floor(mtime / 300) AS slot
    FROM error_history WHERE child_app IS NOT NULL AND mtime IS NOT NULL
    GROUP BY child_app, slot
    QUALIFY count(*) > 2 * avg(count(*)) OVER (PARTITION BY child_app)
),
surges AS (SELECT *, count(*) OVER (PARTITION BY child_app) AS total FROM surging)
SELECT a.child_app AS service_a, b.child_app AS service_b, count(*) AS together,
       a.total AS surges_a, b.total AS surges_b,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM surges a JOIN surges b ON a.slot = b.slot AND a.child_app < b.child_app
GROUP BY a.child_app, b.child_app, a.total, b.total
