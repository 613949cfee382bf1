"""DataFrame -> DataFrame steps: cleaning, encoding, selection, models, sketches."""
