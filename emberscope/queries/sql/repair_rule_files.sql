SELECT path, content, coalesce(len(regexp_extract_all(tail, '[^\n]*\n|[^\n]+')), 0) AS dropped_lines
FROM repaired
WHERE regexp_matches(split_part(path, '/', -1), '(?s)--[tT][aA][gG].*\.[cC][sS][vV]$')
