SELECT e.user_id, count(*) AS friend_count,
       coalesce(list({'user_id': e.friend_id, 'name': n.name, 'city': n.city} ORDER BY e.friend_id)
                  FILTER (WHERE n.user_id IS NOT NULL),
                CAST([] AS STRUCT(user_id BIGINT, name VARCHAR, city VARCHAR)[])) AS friends
FROM edges e LEFT JOIN name_city n ON n.user_id = e.friend_id GROUP BY e.user_id
