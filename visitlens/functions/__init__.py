"""Column expressions: pure ``Column -> Column`` building blocks (JVM-side)."""
