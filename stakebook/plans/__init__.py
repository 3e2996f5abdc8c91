"""Batch queries and jobs, organized by domain.

Each takes ``(spark, source)``, where ``source`` is a directory or a ``Register``, and returns a
DataFrame. Jobs that write output also take an ``output_dir``, which defaults to scratch space.
"""
