"""Column expressions: all run inside the JVM, most inside whole-stage code generation."""
