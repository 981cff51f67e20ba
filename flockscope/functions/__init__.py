"""Column expressions: text splitting and trimming, lenient number parsing, geography."""
