SELECT l.user_id || chr(9) || a.street || ',' || a.city || ',' || a.state || ',' ||
       CAST(l.avg_age AS VARCHAR) AS line
FROM lowest l JOIN addresses a USING (user_id)
