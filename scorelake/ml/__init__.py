"""Distributed regression on Spark. Rows stay on the executors; only parameter-sized summaries are transferred."""
