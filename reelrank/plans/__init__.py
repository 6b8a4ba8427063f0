"""Named jobs.  Each job takes ``(spark, data_dir)``, reads the rating-site tables from that
folder and returns its result as a DataFrame; jobs that keep a table write it to the session's
shared folder first and return it read back.  Beside each job, an ``*_SQL`` constant states the
same result in DuckDB SQL over views named like the tables; the tests compare the two."""
