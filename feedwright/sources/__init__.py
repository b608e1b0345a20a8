"""Readers that parse tables, pages, files and JSON documents into typed rows."""
