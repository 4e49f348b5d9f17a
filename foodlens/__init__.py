"""foodlens: food-insecurity analytics on Apache Spark.

The package turns six raw feeds (county census, food access, monthly
unemployment releases, yearly insecurity estimates, ZIP indicators and
partner-organization submissions) into scores, rankings, tiers, trends,
forecasts, a random-forest risk model and CSV extracts for reporting tools.

Layout:

* ``sources``    fixed input schemas, readers, writers and the upsert store;
* ``functions``  column-level building blocks (rounding, scores, tiers,
                 "current row per key", distributed ranking);
* ``operators``  DataFrame -> DataFrame analytics, grouped by subject;
* ``plans``      multi-step jobs: views, the store refresh, the county
                 scorecard, the risk model, batch upserts, and ``queries``,
                 the path-level entry points ``(spark, root) -> DataFrame``;
* ``streaming``  Structured Streaming jobs over the release feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
