"""Load, curate and analyse financial transactions on Apache Spark."""
