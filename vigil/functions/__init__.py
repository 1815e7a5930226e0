"""Check functions: row-level conditions and personal-data recognisers."""
