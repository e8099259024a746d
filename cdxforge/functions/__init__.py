"""Column functions: pure ``Column -> Column`` building blocks, all JVM-side."""
