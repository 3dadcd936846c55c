SELECT count(*) AS lines FROM text_lines
