"""End-to-end jobs.  Each public job takes ``(spark, base_dir)``, reads the landed
tables under ``base_dir`` and returns its result as a DataFrame.  Jobs that
save tables write them under a fresh run folder in the shared work folder
(see ``grantscape.storage``) and return what they wrote, read back."""
