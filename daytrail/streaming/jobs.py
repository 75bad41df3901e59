"""Registry of streams by name. Tables are single-writer, so run either a table's stream or its daily job.
``health_silver`` and ``health_totals`` both write the readings table, so run only one of them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from daytrail.plans.jobs import LANDING_JOBS, SILVER_JOBS
from daytrail.sources.feeds import Feeds
from daytrail.sources.lake import Lake
from daytrail.streaming.landing import start_landing
from daytrail.streaming.plays import start_play_log
from daytrail.streaming.positions import start_last_position
from daytrail.streaming.runner import TriggerConfig
from daytrail.streaming.silver import start_silver
from daytrail.streaming.totals import start_health_totals, start_hourly_app_usage

STREAMS: dict[str, Callable[[Feeds, Lake, TriggerConfig], StreamingQuery]] = {
    **{landing.name: partial(start_landing, landing) for landing in LANDING_JOBS},
    **{job.name: partial(start_silver, [job]) for job in SILVER_JOBS},
    "play_log": start_play_log,
    "health_totals": start_health_totals,
    "hourly_app_usage": start_hourly_app_usage,
    "last_position": start_last_position,
}
