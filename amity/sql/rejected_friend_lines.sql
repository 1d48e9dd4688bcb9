SELECT line_no, line FROM friend_valid WHERE NOT valid
