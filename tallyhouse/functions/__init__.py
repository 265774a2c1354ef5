"""Column expressions: field parsing, calendar keys, rounding and the SQL cost function."""
