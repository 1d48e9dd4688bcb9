SELECT line_no, user_id, name, street, city, state, dob FROM parsed_profiles
