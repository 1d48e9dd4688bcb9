SELECT user_id, count(*) AS line_count,
       count(DISTINCT (coalesce(name, '<null>'), coalesce(street, '<null>'), coalesce(city, '<null>'),
                       coalesce(state, '<null>'), coalesce(CAST(dob AS VARCHAR), '<null>'))) AS versions,
       max(line_no) AS current_line_no
FROM parsed_profiles GROUP BY user_id HAVING versions > 1
