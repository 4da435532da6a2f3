"""DataFrame-to-DataFrame transformations. Table writes are handled by ``plans``.

Most are lazy. Those that number rows, replay a log or detect large groups trigger Spark jobs when
called, and may checkpoint to the directory set by ``spark.checkpoint.dir``.
"""
