"""Column expressions shared by the queries: exact rounding, formats, dates and text."""
