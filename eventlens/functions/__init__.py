"""Column expressions for text, numbers and times. All of them run inside the JVM."""
