"""DataFrame operators of the enrichment jobs."""
