"""Generic DataFrame operators: they take column names as parameters and
hold no domain constants."""
