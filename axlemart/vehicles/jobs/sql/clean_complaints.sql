SELECT DISTINCT * FROM clean_text
