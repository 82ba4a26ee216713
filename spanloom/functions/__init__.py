"""Column expressions. All use only built-in functions, so they run in the JVM and support streaming DataFrames."""
