"""Environment configuration: the locations of a deployment's raw feeds and lake."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from daytrail.plans.location.cache import with_stored_cache
from daytrail.sources.catalog import Catalog
from daytrail.sources.feeds import CacheSettings, Feeds
from daytrail.sources.lake import Lake

# The catalog dataset whose ``feeds`` and ``lake`` entries define each environment's paths.
PLATFORM = "platform"


@dataclass(frozen=True)
class Environment:
    """The inputs and the storage of one deployment, such as ``local`` or ``prod``."""

    feeds: Feeds
    lake: Lake

    @classmethod
    def from_catalog(cls, catalog: Catalog, as_of: datetime) -> Environment:
        """Build the environment from a catalog. Its geocode cache includes resolved addresses stored in the lake."""
        cache_settings = CacheSettings(**catalog.settings.get("address_cache", {}))
        feeds = Feeds(
            catalog.spark, catalog.path(PLATFORM, "feeds"), as_of, cache_settings
        )
        lake = Lake(catalog.spark, catalog.path(PLATFORM, "lake"))
        return cls(with_stored_cache(feeds, lake), lake)
