"""Portfolio and customer spend reports."""
