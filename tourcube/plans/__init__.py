"""Quarterly refresh pipeline, from source files to lake, warehouse, staging views and marts."""
