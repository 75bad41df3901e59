"""Registry of all landing and silver jobs."""

from __future__ import annotations

from daytrail.plans.code.silver import CODE_EVENTS_JOB
from daytrail.plans.console.silver import GAME_PROFILES_JOB, GAME_TOTALS_JOB
from daytrail.plans.health.landing import HEALTH_LANDING_JOB
from daytrail.plans.health.silver import READINGS_JOB, WORKOUTS_JOB
from daytrail.plans.location.landing import LOCATION_LANDING_JOB
from daytrail.plans.location.silver import POINTS_JOB
from daytrail.plans.music.artists import ARTIST_HISTORY_JOB
from daytrail.plans.music.plays import PLAYS_JOB
from daytrail.plans.screen.landing import SCREEN_TIME_LANDING_JOB
from daytrail.plans.screen.silver import DESKTOP_SCREEN_JOB, PHONE_SCREEN_JOB

LANDING_JOBS = (LOCATION_LANDING_JOB, SCREEN_TIME_LANDING_JOB, HEALTH_LANDING_JOB)

# Ordered slowest first, so long-running jobs do not become stragglers in a concurrent refresh.
SILVER_JOBS = (
    POINTS_JOB,
    READINGS_JOB,
    WORKOUTS_JOB,
    PHONE_SCREEN_JOB,
    DESKTOP_SCREEN_JOB,
    GAME_TOTALS_JOB,
    GAME_PROFILES_JOB,
    ARTIST_HISTORY_JOB,
    PLAYS_JOB,
    CODE_EVENTS_JOB,
)
