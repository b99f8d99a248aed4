"""clickmart: web-shop clickstream analytics on Spark.

The package loads raw shop events (from the producer's feed or from CSV load
files), normalises them into user, session and staging tables, and computes
the activity, conversion, payment-failure and session-duration marts plus a
set of operational reports. Everything is expressed with DataFrame operators
so Catalyst plans the work and it scales with the cluster.
"""

DEFAULT_HOST = "shop.example"
