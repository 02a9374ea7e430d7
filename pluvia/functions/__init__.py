"""Column expressions: strict parsing and great-circle geometry."""
