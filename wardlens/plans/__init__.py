"""The registry's batch jobs, composed from ``operators`` and ``models``.

A job is a function of ``(spark, data_dir)`` that returns its main result. Jobs that write tables
also take ``out_dir``, and publish them there as one release (see ``sources.releases``); without it
they write to scratch space. Each ``*_sql`` module reimplements the matching job module in DuckDB
SQL, as an independent reference that the tests compare the jobs against.
"""
