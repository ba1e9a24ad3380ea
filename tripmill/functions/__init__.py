"""Column expressions for trip data. All use built-in Spark functions and run in the JVM."""
