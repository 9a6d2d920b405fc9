"""starmart: turn a wide transaction feed into a star-schema warehouse on Spark.

The package is organised by kind of work:

* ``functions``  - column expressions (calendar parts, token access, exact percentages)
* ``operators``  - reusable DataFrame operators (dense keys, lookups, grouped rates,
  top-k, data-quality checks, sketches, graph components, time series)
* ``sources``    - readers and writers (JDBC, delimited text, CSV export, catalog warehouse)
* ``plans``      - the star-schema model and the builders that apply it
* ``streaming``  - Structured Streaming jobs over landing folders
* ``atm``        - the cash-machine feed: its schema, star model, reports and jobs
"""

__version__ = "0.1.0"
