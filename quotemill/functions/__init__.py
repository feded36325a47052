"""Column expressions for string parsing, exact decimal arithmetic, labels and event time."""
