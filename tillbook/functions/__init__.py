"""Column expressions that use only built-in Spark functions, so data stays in the JVM."""
