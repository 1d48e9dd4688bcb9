SELECT d.user_a, d.user_b, d.details
FROM details d JOIN requested r USING (user_a, user_b)
