"""pagemill: Spark jobs that turn saved web pages into clean, deduplicated business tables."""
