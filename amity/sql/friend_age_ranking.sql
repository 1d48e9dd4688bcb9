SELECT row_number() OVER (ORDER BY avg_age DESC, user_id DESC) AS position, user_id, avg_age
FROM averages
