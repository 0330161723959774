SELECT * FROM control_lines
