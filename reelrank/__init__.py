"""reelrank: ratings analytics and collaborative filtering on Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``sources``   - readers with declared schemas for the rating-site tables, and sinks;
* ``functions`` - column expressions (rating validity, label values, hash sampling keys, text);
* ``operators`` - the data work: current ratings, catalog and genre statistics, profiles,
  slates, similarities, neighbours, recommenders, evaluation, approximate summaries;
* ``plans``     - named end-to-end jobs that read a folder of tables and return a result;
* ``streaming`` - Structured Streaming versions of the ingestion and statistics jobs.

Operators hold no globals, create no session and never collect a table to the driver.
"""

__version__ = "0.1.0"
