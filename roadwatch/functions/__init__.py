"""Column expressions (all JVM-side built-ins) used by the operators."""
