"""Job registry that discovers the library's jobs by function signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("cardmill.plans", "cardmill.streaming")


def discover_jobs(packages: Sequence[str] = _JOB_PACKAGES) -> dict[str, Job]:
    """Return, keyed by name, the public functions that require only `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: member
                for name, member in vars(module).items()
                if _is_job(member, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member, eval_str=True)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
