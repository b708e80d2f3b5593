"""limnoframe: catchment and lake water-quality analytics as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames keyed by site, so the
same code serves one lake or a monitoring network of any size. Sub-packages:

* ``sources``   - ingest of the raw tables (stations, daily values, lab samples,
  weather grid, crawled catalogue) into clean keyed tables, and table sinks.
* ``functions`` - column expressions: flags, status classes, labels, calendars,
  unit conversion, map projection.
* ``operators`` - periods, windows, profiling, catchments and grids, trees,
  forests, Bayesian networks and forecasts.
* ``plans``     - the named jobs that read the tables of a data folder and
  chain the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
