"""End-to-end jobs.  Each job takes ``(spark, base_dir)`` -- a folder holding the
result log and its companion tables as Parquet -- plus keyword parameters, and returns
its result as a DataFrame.  Jobs that must persist output write under the session's
shared work folder (see ``gradewise.session.work_dir``)."""
