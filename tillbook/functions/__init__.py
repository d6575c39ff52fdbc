"""Column expressions for money, wall-clock time and JSON text. All of them run inside the JVM."""
