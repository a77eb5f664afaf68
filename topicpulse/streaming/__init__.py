"""Structured Streaming forms of the jobs.

* ``sources``    follow topic and segment folders as streams
* ``trailing``   trailing-hour counts as a changelog (stateful processor)
* ``histogram``  live histogram table and per-second leaderboard feed
* ``ingest``     bounded-rate and newly-listed segment ingestion

Every query writes to a file sink with its own checkpoint, so a stop and
restart neither loses nor repeats output rows.
"""
