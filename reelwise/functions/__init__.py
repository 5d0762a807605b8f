"""Column expressions for the rating scale, field parsing and UTC dates."""
