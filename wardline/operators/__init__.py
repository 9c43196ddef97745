"""General-purpose DataFrame operators that distribute work Spark would otherwise run in a single task."""
