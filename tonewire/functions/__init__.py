"""Column expressions for text, arrays, scores and UTC time, composed from Spark built-in functions."""
