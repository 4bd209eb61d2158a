"""Power-outage and weather analytics on Apache Spark."""
