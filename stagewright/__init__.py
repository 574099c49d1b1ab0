"""stagewright: raw-to-staging batch and streaming jobs for a retail and movie-review shop.

The library turns raw deliveries (review text, XML activity logs, invoice lines) into typed,
analysis-ready data with Spark DataFrame expressions only:

* ``functions``  - column expressions (tokens, keyword flag, XML fields, casts with checks)
* ``sources``    - readers and writers (CSV, Avro, catalog tables, JDBC) with safe publishing
* ``operators``  - DataFrame -> DataFrame steps (cleaning, joins, reports)
* ``plans``      - end-to-end jobs and reports that take paths or a raw-layer folder
* ``streaming``  - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
