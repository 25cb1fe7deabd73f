"""cartograph: retail purchase analytics on Spark.

The package turns raw purchase histories, buyer surveys, a state lookup and
saved census API responses into a cleaned star schema, seven delivery marts,
dashboard analytics and data-quality reports.  Every step is a lazy
DataFrame transformation, so Catalyst plans the whole chain and the work
scales with the cluster.

Layout:

* ``sources``   - raw table readers, CSV drop parsing, census payloads, sinks
* ``functions`` - reusable column expressions (cleaning, calendar, statistics)
* ``operators`` - staging, star schema, marts, analytics, quality checks and
                  the exploratory models built on the star
* ``plans``     - jobs that chain the operators over a folder of tables and
                  write the results as tables
* ``streaming`` - Structured Streaming versions of staging and the state mart
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
