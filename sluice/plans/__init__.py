"""Jobs and queries. ``jobs`` holds the raw-to-delivery pipeline; the other modules hold
analytic and audit queries over the same data."""
