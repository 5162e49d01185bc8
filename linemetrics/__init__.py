"""OEE, alerting and reliability analytics for factory machine telemetry, on PySpark."""
