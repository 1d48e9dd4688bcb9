SELECT line_no, line FROM profile_accepted WHERE NOT accepted
