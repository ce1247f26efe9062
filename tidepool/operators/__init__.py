"""DataFrame operators: relational, sequence, text and trip operators with column names as parameters."""
