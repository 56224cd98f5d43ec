"""Registry of jobs that can be run by name against a recording."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from punctua import models, plans, reports, streaming

Job = Callable[[SparkSession, str], DataFrame]


def recording_jobs() -> dict[str, Job]:
    """Return the library's ``run_<name>(spark, recording_dir)`` functions, keyed by job name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, reports, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name.removeprefix("run_"): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith("run_")
    }
