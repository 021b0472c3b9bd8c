"""Every job that runs on a folder of raw tables, by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.controls import jobs as controls
from duebook.dashboard import jobs as dashboard
from duebook.drills import jobs as drills
from duebook.learning import jobs as learning
from duebook.plans import jobs as plans
from duebook.reports import jobs as reports
from duebook.streaming import jobs as streaming

# A job takes the session and the folder, then keyword options that all have defaults.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, reports, dashboard, controls, streaming, learning, drills)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
