"""Column expressions for text, numbers, dates, JSON and object keys. All run inside the JVM."""
