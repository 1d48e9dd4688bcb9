SELECT user_a || ',' || user_b || chr(9) || mutual_count || chr(9) ||
       CASE WHEN mutual_count = 0 THEN 'No Mutual Friends' ELSE array_to_string(mutual, ',') END AS line
FROM mutual
