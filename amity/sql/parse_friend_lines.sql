SELECT line_no, user_id, friends FROM parsed_friends
