"""Column expressions shared by the operators; all JVM-side, none is a Python UDF."""
