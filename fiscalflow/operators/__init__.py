"""Table-level steps: landings, headers, cells, prices, lookups and labels."""
