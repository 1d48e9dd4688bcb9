SELECT p.user_id, count(*) AS valid_lines, CAST(sum(len(p.friends)) AS BIGINT) AS items,
       any_value(d.degree) AS distinct_friends, bool_or(list_contains(p.friends, p.user_id)) AS self_listed
FROM parsed_friends p JOIN degrees d USING (user_id) GROUP BY p.user_id
