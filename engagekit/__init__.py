"""engagekit: user-engagement analytics for mobile-app event logs on Apache Spark.

The library turns an app's event log, user tags, profiles, balances, orders and
campaign tables into the metrics a growth team watches every day:

* daily, month-to-date and monthly active users, per branch and overall;
* new-user cohort retention over 1, 2 and 3 months against paced targets;
* one-day-ahead activity forecasts with drop alerts;
* exact-size, seeded random campaign groups and their outcome reports;
* per-user feature tables and a propensity model for campaign targeting.

Every operator is a function from DataFrames to a DataFrame that covers all
periods and segments in one lazy plan (``engagekit.operators``). Jobs that read
tables from a folder, write their stores and return a result live in
``engagekit.plans``; Structured Streaming jobs that keep the metrics current
live in ``engagekit.streaming``.
"""

__version__ = "0.1.0"
