SELECT * FROM all_lines_cleaned WHERE source = 'feed'
