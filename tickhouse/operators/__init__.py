"""DataFrame -> DataFrame operators: ingestion, metrics, serving, watchlists and alerts."""
