"""corvid: hour-of-day histograms, word counts and star/galaxy classification on Spark.

The package is organised the way a Spark job is built:

* ``functions``  column expressions (time parsing, tokenizers, tuple text, JSON records)
* ``sources``    readers and writers (tables, text folders, delimited files, count files, models)
* ``operators``  DataFrame-to-DataFrame building blocks (grouping, top-k, features, evaluation)
* ``plans``      end-to-end jobs over the project's tables
* ``streaming``  the same jobs as Structured Streaming queries with checkpoints
"""

__version__ = "0.1.0"
