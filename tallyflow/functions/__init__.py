"""Column expressions shared by the jobs; all evaluate inside the JVM (no Python UDFs)."""
