"""rareclass: profile, model and score tables with a rare binary label on Spark.

The package is organised by what the code does:

* ``sources``   - reading delivered CSV lines, Parquet stages, catalog tables and model folders
* ``functions`` - column expressions shared by the operators (number checks, seeded draws, binning)
* ``operators`` - DataFrame-in, DataFrame-out building blocks (profiles, splits, models, metrics)
* ``plans``     - end-to-end jobs over a folder of input tables, one function per job
* ``streaming`` - the request-scoring stream

The library never creates a Spark session; callers pass one in.
"""

__version__ = "0.1.0"
