"""The loan jobs. Each public job is a function of ``(spark, data_dir)`` that reads the
Parquet tables of ``data_dir`` and returns a DataFrame; jobs that write files take an
``out_dir`` too, defaulting to a new folder under the session's output root."""
