"""Data sources and sinks: input tables, folders of CSV and HTML files, and the warehouse."""
