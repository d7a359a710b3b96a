"""Column expressions for parsing record fields. All of them run natively in the JVM."""
