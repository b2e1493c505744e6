"""Column expressions for text, dates and measures. All use built-in functions that run in the JVM."""
