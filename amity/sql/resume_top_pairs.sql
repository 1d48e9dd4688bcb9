SELECT position, user_a, user_b, mutual_count, mutual FROM top_pairs
