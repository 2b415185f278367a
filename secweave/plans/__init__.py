"""Query plans: each function takes ``(spark, base)``, reads the landed tables under
``base`` and returns the result DataFrame, lazily.  ``run_*`` jobs also write their
outputs where the job's steps call for files."""
