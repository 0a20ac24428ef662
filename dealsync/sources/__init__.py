"""Readers for branch views, the staging table, input tables and delimited files."""
