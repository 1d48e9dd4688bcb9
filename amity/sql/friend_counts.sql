SELECT user_id, sum(l) AS listed, sum(b) AS listed_by, sum(r) AS reciprocal FROM (
  SELECT user_id, 1 AS l, 0 AS b, 0 AS r FROM edges
  UNION ALL SELECT friend_id, 0, 1, 0 FROM edges
  UNION ALL SELECT user_a, 0, 0, 1 FROM pairs WHERE reciprocal
  UNION ALL SELECT user_b, 0, 0, 1 FROM pairs WHERE reciprocal
) GROUP BY user_id
