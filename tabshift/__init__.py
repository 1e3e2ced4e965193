"""tabshift: Spark jobs that prepare partly labelled passenger rosters for prediction.

Modules:

* ``sources``   readers for the roster tables and raw CSV batches
* ``functions`` column functions for text cleaning and ticket keys
* ``operators`` reusable DataFrame operators (current records, encoders,
  ordinals, folds, metrics, imputation, record linkage, models)
* ``plans``     the jobs, each a function of (spark, folder of tables)
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
