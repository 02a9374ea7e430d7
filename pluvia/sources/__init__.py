"""Source tables, document collections, layer tables and connectors."""
