"""Column expressions for timestamps, metric names, tags, units and JSON strings. All of them run in the JVM."""
