"""Column expressions (JVM-side) and small numeric helpers used inside Arrow tasks."""
