"""Column expressions used by the cleaning jobs; all run JVM-side."""
