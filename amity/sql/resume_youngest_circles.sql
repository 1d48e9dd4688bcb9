SELECT l.user_id, a.street, a.city, a.state, l.avg_age
FROM lowest l JOIN addresses a USING (user_id)
