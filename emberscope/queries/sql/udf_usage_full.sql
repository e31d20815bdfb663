SELECT path, stem, total, usage_line FROM usage_lines WHERE mode = 'full'
