SELECT source, line_id, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL
