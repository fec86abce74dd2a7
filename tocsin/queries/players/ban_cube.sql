SELECT grouping(upf, category, auto)::INTEGER AS left_out, upf, category, auto,
       count(*) AS bans, count(DISTINCT role_id) AS banned_roles
FROM ban_history
GROUP BY CUBE (upf, category, auto)
