"""Column expressions that normalize and parse raw feed strings, all evaluated in the JVM."""
