"""Composed jobs over the credit tables, one function per job taking (spark, data_dir)."""
