SELECT * FROM friend_ages
