"""Column expressions for formats, numbers, text and time. All of them run natively in the JVM."""
