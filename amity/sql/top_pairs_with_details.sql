SELECT t.position, t.user_a, t.user_b, t.mutual_count, d.details
FROM top_pairs t JOIN details d USING (user_a, user_b)
