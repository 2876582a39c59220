"""Readers for raw and stored data, and writers for tables, score files and reports."""
