"""Column expressions for medicine text. All run natively in the JVM."""
