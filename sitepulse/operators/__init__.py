"""DataFrame -> DataFrame operators of the monitoring engine."""
