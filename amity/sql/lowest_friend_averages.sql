SELECT * FROM lowest
