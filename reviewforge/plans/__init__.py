"""Jobs: analytical questions, audits, feed normalisation, loading, layouts, models."""
