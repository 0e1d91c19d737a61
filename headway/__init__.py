"""headway: transit analytics on Spark.

Schedule feeds, landed arrivals and vehicle responses, rider searches and the
live fleet state are handled as DataFrame transformations.  Sub-packages:

* ``sources``    - declared schemas, table readers, XML and zip/CSV scans
* ``functions``  - column expressions (ids, clocks, local days, labels)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - jobs over a folder of tables: read, run operators, write
* ``streaming``  - Structured Streaming versions of the live flows
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
