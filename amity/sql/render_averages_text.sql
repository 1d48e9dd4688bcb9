SELECT user_id || chr(9) || CAST(avg_age AS VARCHAR) AS line FROM lowest
