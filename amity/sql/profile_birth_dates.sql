SELECT user_id, dob FROM profiles WHERE dob IS NOT NULL
