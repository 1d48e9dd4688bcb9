SELECT CAST(row_number() OVER (ORDER BY listed DESC, user_id) AS INT) AS position, user_id, listed
FROM (SELECT user_id, CAST(sum(l) AS BIGINT) AS listed FROM (
        SELECT user_id, 1 AS l FROM edges UNION ALL SELECT friend_id, 0 FROM edges) GROUP BY user_id)
ORDER BY listed DESC, user_id LIMIT 10
