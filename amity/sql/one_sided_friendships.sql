SELECT lister, CASE WHEN lister = user_a THEN user_b ELSE user_a END AS listed
FROM pairs WHERE n_edges = 1 AND user_a <> user_b
