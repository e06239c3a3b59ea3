"""DataFrame -> DataFrame building blocks of the loads and reports."""
