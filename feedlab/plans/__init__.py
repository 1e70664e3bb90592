"""End-to-end jobs over a folder of ``<table>.parquet`` logs.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
standard defaults, reads ``feed_actions``, ``message_actions`` and
``experiments`` from ``data_dir`` with declared schemas, and returns a lazy
DataFrame.  Jobs that load tables write them under the session's
checkpoint folder (or an explicit ``target``) and return what they wrote.
"""
