SELECT * FROM ranked_members WHERE dimension IN ('product', 'customs', 'mode', 'factor') AND rank <= 10
