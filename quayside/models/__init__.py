"""Statistical models and iterative algorithms. Each scans the facts once and then works on aggregates."""
