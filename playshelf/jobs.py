"""Registry of all jobs that run on an archive, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from playshelf.catalog import queries as catalog
from playshelf.coplay import queries as coplay
from playshelf.crawl import queries as crawl
from playshelf.plans import queries as plans
from playshelf.players import queries as players
from playshelf.recommend import queries as recommend
from playshelf.streaming import queries as streaming


def _discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module`, excluding imported ones."""
    functions = {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
    }
    return {
        name: job
        for name, job in functions.items()
        if job.__module__ == module.__name__ and name[0] != "_"
    }


JOBS = {
    name: job
    for module in (plans, crawl, catalog, players, coplay, recommend, streaming)
    for name, job in _discover_jobs(module).items()
}
