"""Structured Streaming jobs: the producers, the consumer, and live views of the feeds.

Every ``start_*`` function returns its running query. Each takes a checkpoint directory to resume
from and a trigger ``interval``. Without an interval, it processes all available data and stops.
"""
