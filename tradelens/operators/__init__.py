"""DataFrame-to-DataFrame operators: validation, sides, matching, ordering,
expansion, summaries, keyed tables, deliveries and analytics."""
