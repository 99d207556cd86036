"""Every job as a function of (spark, tables folder)."""
