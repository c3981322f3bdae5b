SELECT entry AS host FROM release_entries WHERE file_name = 'domains.txt'
