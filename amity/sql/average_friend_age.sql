SELECT * FROM averages
