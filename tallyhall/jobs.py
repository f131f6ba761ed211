"""Job discovery. A job is any public function that takes `(spark, data_dir, settings)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallyhall import models, plans, service, streaming


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:3] == ["spark", "data_dir", "settings"]


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs_by_name = {}
    for package in (service, plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs_by_name.update(
                inspect.getmembers(importlib.import_module(module.name), _is_job)
            )
    return jobs_by_name
