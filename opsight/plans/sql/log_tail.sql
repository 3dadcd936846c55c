SELECT line_id, file_name, line FROM log_lines WHERE contains(lower(line), 'info')
