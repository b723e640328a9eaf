-- One row per distinct deal line.
SELECT DISTINCT * FROM deal_lines
