"""Network traffic log analytics on Spark.

Loads firewall log exports into a canonical, day-partitioned table; ranks apps,
users and devices by time, sessions and bytes; measures social media use and
risk exposure; detects trends and anomalies; derives findings and
recommendations; and renders one Markdown report per user. It also processes
tables of stored analysis answers, query results and chat conversations.
"""

__version__ = "0.1.0"
