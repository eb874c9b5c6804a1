"""DataFrame-in, DataFrame-out operators. Column names are arguments with table defaults."""
