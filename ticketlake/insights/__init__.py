"""Analytics beyond the service reports: recurrence, availability, grouping, approximate aggregates and themes."""
