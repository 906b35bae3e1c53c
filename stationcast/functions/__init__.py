"""Column expressions for parsing, calendar features, error metrics and seeded sampling."""
