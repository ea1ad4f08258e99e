"""Schema definitions, and readers and writers for files, databases and streams."""
