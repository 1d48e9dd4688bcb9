SELECT user_a, user_b, reciprocal FROM pairs
