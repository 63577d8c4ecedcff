"""Column expressions shared by the operators: timestamps, delays, lenient parsing, keys and distances."""
