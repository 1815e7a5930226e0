"""Ready-made jobs over the plant's tables; each takes (spark, tables folder)."""
