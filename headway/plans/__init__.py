"""Jobs over a folder of tables: read with declared schemas, run operators, write.

Every job takes ``(spark, folder)`` and returns a DataFrame; jobs that keep
tables current also write them below the warehouse root (see
:mod:`headway.session`).
"""
