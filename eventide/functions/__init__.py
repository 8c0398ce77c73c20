"""Column-level functions: pure Spark expressions, evaluated in the JVM."""
