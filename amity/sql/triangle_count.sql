SELECT count(*) AS triangles
FROM pairs p JOIN pairs q ON q.user_a = p.user_b AND q.reciprocal
             JOIN pairs r ON r.user_a = p.user_a AND r.user_b = q.user_b AND r.reciprocal
WHERE p.reciprocal
