"""Column expressions for timestamps, prices and messages. All of them run inside the JVM."""
