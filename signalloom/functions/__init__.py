"""Column expressions for timestamps, names and readings. All of them run inside the JVM."""
