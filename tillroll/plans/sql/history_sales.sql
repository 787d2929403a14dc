SELECT * FROM history_lines WHERE quantity > 0
