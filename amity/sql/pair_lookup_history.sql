SELECT least(user_x, user_y) AS user_a, greatest(user_x, user_y) AS user_b,
       count(*) AS requests, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM pair_lookups
WHERE user_x IS NOT NULL AND user_y IS NOT NULL
GROUP BY ALL
