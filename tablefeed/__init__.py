"""Turn tables with a time column into ordered, replayable message feeds, on Apache Spark."""
