"""Column expressions: labels, calendar keys and display formats."""
