"""loanlab: loan analytics and default prediction as Spark DataFrame jobs.

The package is organised by role:

* ``loanlab.sources``   readers and writers (Parquet tables, text, CSV exports, report sinks)
* ``loanlab.functions`` column expressions shared by many jobs (tenure parsing, hashing, scores)
* ``loanlab.operators`` generic DataFrame -> DataFrame operators (profiling, ranking, metrics,
  encoding, sampling, nearest neighbours)
* ``loanlab.plans``     the loan jobs themselves, each a function of ``(spark, data_dir)``
* ``loanlab.streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
