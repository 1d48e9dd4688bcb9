SELECT * FROM name_city
