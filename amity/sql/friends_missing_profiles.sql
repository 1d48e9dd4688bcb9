SELECT user_id, CAST(sum(n) AS BIGINT) AS listed_by FROM (
  SELECT user_id, 0 AS n FROM edges
  UNION ALL SELECT friend_id, CASE WHEN user_id <> friend_id THEN 1 ELSE 0 END FROM edges
) WHERE user_id NOT IN (SELECT user_id FROM profiles) GROUP BY user_id
