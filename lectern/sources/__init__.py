"""Table schemas, file readers and file writers."""
