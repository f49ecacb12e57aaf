"""Column expressions: tag lists, delimited-field parsing and text rendering."""
