"""Column expressions for money, time and JSON. All of them run natively in the JVM."""
