SELECT v.user_id, a.street, a.city, a.state, v.avg_age
FROM averages v JOIN addresses a USING (user_id)
