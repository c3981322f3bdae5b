SELECT src, entry AS host, copies FROM release_entries WHERE src IS NOT NULL
