"""Load jobs and reports, each a function of ``(spark, source_dir)``."""
