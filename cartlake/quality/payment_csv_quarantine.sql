SELECT source_file, line_number, line_text, reason FROM judged_lines WHERE reason IS NOT NULL
