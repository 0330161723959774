SELECT * FROM control_checks
