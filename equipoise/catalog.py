"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from equipoise.plans.analytics import jobs as analytics
from equipoise.plans.estimates import jobs as estimates
from equipoise.plans.history import jobs as history
from equipoise.plans.index import jobs as index
from equipoise.plans.ingest import jobs as ingest
from equipoise.plans.quality import jobs as quality
from equipoise.plans.upkeep import jobs as upkeep
from equipoise.plans.variants import jobs as variants
from equipoise.streaming import jobs as streaming

Job = Callable[..., DataFrame]

_MODULES = (
    index,
    upkeep,
    ingest,
    quality,
    history,
    variants,
    analytics,
    estimates,
    streaming,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
