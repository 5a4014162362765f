"""Binary formats of Example files, read and written in batches inside Spark tasks."""
