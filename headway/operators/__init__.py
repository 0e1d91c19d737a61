"""DataFrame -> DataFrame operators, grouped by flow."""
