SELECT * FROM ranked_members WHERE (dimension = 'country' AND rank <= 15) OR (dimension = 'state' AND rank <= 27)
