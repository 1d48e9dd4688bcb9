SELECT h.user_id, a.street, a.city, a.state, h.avg_age
FROM (SELECT * FROM averages ORDER BY avg_age DESC, user_id DESC LIMIT 15) h JOIN addresses a USING (user_id)
