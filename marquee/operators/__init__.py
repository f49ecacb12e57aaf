"""Table operators that work on any DataFrame given column names."""
