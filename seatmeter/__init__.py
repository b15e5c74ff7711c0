"""Usage and cost analytics for a coding assistant's daily reports, built on Apache Spark."""
