"""topicpulse: most-mentioned names in news-metadata feeds, on Spark.

Batch jobs read the feed's 15-minute segment files (or a table of their
lines), extract the names each record mentions and report every day's top
topics. Streaming jobs keep each name's count over the trailing hour,
publish a changelog, and turn it into a live histogram and leaderboard.

Sub-packages:

* ``functions``  column expressions (decoding, field access, names, times)
* ``sources``    readers for segment lines, topics, saved reports, sensors
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs of ``(spark, data_dir)`` built from the above
* ``streaming``  Structured Streaming forms of the jobs
* ``sinks``      writers for JSON lines, text reports and changelogs
"""

__version__ = "0.1.0"
