SELECT mutual_count, count(*) AS pairs FROM mutual GROUP BY mutual_count
