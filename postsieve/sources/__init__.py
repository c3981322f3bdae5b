"""Input sources: raw tables, the feed catalogue, suffix rules, releases and user-supplied files."""
