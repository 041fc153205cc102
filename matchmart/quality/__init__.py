"""Data quality checks for dropped or duplicated rows caused by source documents and manually maintained lists."""
