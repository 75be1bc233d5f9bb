"""sitepulse: monitoring analytics for a field array of detector units on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions (``sitepulse.operators``),
readers and writers live in ``sitepulse.sources``, ready-to-run jobs over a tables
directory in ``sitepulse.jobs`` and continuous versions in ``sitepulse.streaming``.
"""
