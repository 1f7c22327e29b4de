-- Training lines without the header token.
SELECT line_id, source_file, line FROM listing_lines WHERE NOT contains(line, 'neigh_id')
