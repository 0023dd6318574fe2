"""End-to-end jobs.  Each public function of the form ``job(spark,
source_dir, ...)`` reads the landed logs below ``source_dir`` and returns
the job's result as a DataFrame; parameters default to the production
settings."""
