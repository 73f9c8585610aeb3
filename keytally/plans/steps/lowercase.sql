SELECT * FROM {{lowered_lines}}
