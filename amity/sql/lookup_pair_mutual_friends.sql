SELECT m.user_a, m.user_b, m.mutual_count, m.mutual
FROM mutual m JOIN requested r USING (user_a, user_b)
