"""Data model: transformations from typed source rows to the dashboard's fact and dimension tables."""
