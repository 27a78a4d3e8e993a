"""Column expressions: trimming, parsing, text cleaning and report formatting."""
