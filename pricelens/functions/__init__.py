"""Column transforms: parsers, hierarchy levels, bands, labels and compounding helpers."""
