"""DataFrame-to-DataFrame operators: cleaning, matching, enrichment, star schema, measures, model."""
