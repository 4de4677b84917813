"""DataFrame operators: event cohorts, as-of and interval joins, keyed merges."""
