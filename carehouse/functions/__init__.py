"""Column expressions and date helpers. All expressions run in the JVM, without Python UDFs."""
