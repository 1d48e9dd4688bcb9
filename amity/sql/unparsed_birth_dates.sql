SELECT line_no, user_id, raw_dob FROM parsed_profiles WHERE dob IS NULL
