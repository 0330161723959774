SELECT * FROM ranked_members WHERE (dimension = 'hs4' AND rank <= 15) OR (dimension = 'section' AND rank <= 21)
