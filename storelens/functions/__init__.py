"""Column -> Column helpers: lenient parsing, flags, text normalization."""
