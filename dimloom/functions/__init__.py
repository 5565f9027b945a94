"""Column expressions for JSON, strings and timestamps. All of them run inside the JVM."""
