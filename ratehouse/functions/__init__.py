"""Column expressions: id and score rules, repeatable draws, calendar keys."""
