"""Column expressions for access log fields. All of them run natively in the JVM."""
