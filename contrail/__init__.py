"""contrail: flight operations analytics on Apache Spark.

Batch and streaming jobs over on-time flight records and passenger market
segments: cleaning and typing raw deliveries, punctuality rankings, route
delay summaries, airport popularity and its distribution, two-leg itinerary
search, network analysis, serving tables for user lookups, and running
leaderboards on a message stream.

Every job is a Spark DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
