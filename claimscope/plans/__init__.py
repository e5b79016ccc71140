"""Views of the data, the metric-table builder, stored SQL and the batch jobs."""
