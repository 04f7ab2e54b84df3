"""Column expressions for money, time, statistics and raw text. All run in the JVM unless noted otherwise."""
