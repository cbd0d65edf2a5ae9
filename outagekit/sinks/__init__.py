"""Where and how results leave Spark: report tables and CSV exports."""
