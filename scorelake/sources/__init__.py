"""Readers and writers for input tables, raw files, stored tables, the model store and relational databases."""
