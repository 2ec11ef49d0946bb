"""Domain queries: the movie-subscription catalog, retail order lines, film
credits, staff and people records. Each ``*_job(spark, base_dir)`` reads the
tables it needs from ``base_dir`` and returns a lazy DataFrame."""
