"""hirescope: a Spark-native lakehouse for job-board vacancy data.

Layers, each a set of pure ``DataFrame -> DataFrame`` functions:

* ``sources``   - typed readers for the landed log, the broker backlog and fetched
                  pages; lakehouse table provisioning and snapshot writes; message
                  encoding for the vacancy and dead-letter topics.
* ``functions`` - column expressions shared by every layer (cleaning, keys, dates,
                  salary math, buckets) and the Arrow-batched HTML/JSON helpers.
* ``operators`` - the normalisation (silver), marts (gold), serving queries and
                  page extraction steps.
* ``plans``     - composite jobs: silver build, gold build, full refresh,
                  incremental upsert, dashboard load, page-to-message extraction.
* ``streaming`` - the incremental landing stream into the bronze log.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
