"""Statistical models of wear, failure and performance, fitted on Spark."""
