"""Column expressions: time, exact arithmetic and business labels. All run inside the JVM."""
