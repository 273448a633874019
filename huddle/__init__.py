"""huddle: Spark jobs for football player-tracking analytics.

The library turns weekly tracking feeds and four side tables (games, plays,
players, tackle outcomes) into tackle leaderboards, data-quality reports, a
clean numeric feature table, reproducible train/test data and evaluated
classifiers of tackle success.  Every step is a DataFrame transformation that
Spark plans and distributes; nothing row-level is collected to the driver.

Subpackages
-----------
sources    declared schemas, readers and writers
functions  column expressions (unit conversions, lenient parsing, hashing)
operators  reusable DataFrame operators (joins, summaries, cleaning,
           sampling, features, models, evaluation)
plans      the football jobs, each a function of (spark, data_dir)
streaming  incremental ingest and aggregation with Structured Streaming
"""

__version__ = "0.1.0"
