"""Column expressions for numbers, text, JSON, timestamps and market conventions. All run inside the JVM."""
