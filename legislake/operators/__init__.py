"""DataFrame operators: parsing and normalizing, change detection, merges, checks, search and corpus jobs."""
