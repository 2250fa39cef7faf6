"""Jobs and named reports.  Each report takes ``(spark, data_dir)``: it reads
the search-trends tables of ``data_dir`` and returns a DataFrame."""
