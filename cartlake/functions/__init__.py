"""Column expressions for timestamps, money, text and coordinates, all evaluated in the JVM."""
