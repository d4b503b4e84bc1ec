"""Decorator for running reports on a stored warehouse, or on raw feeds with configurable forces and calendar."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, update_wrapper
from inspect import Parameter, signature

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.warehouse.model import (
    StoredWarehouse,
    Warehouse,
    open_warehouse,
    warn_outside_calendar,
)
from blotter.session import run_concurrently


def report(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``compute(spark, warehouse, ...)`` as a job with signature ``(spark, folder, ..., forces, start, as_of)``.

    ``folder`` is a path to a stored warehouse or raw tables, or an open ``Warehouse``. The three added options
    apply only to raw tables, for which a warning reports the number of rows outside the calendar.
    """

    def job(
        spark: SparkSession,
        folder: str | Warehouse,
        *args,
        forces: Sequence[str] | None = None,
        start: date | None = None,
        as_of: date | None = None,
        **kwargs,
    ) -> DataFrame:
        if isinstance(folder, Warehouse):
            return compute(spark, folder, *args, **kwargs)
        warehouse = open_warehouse(spark, folder, forces, start, as_of)
        run_report = partial(compute, spark, warehouse, *args, **kwargs)
        if isinstance(warehouse, StoredWarehouse):
            return run_report()
        check_calendar = partial(
            warn_outside_calendar, warehouse.feeds.street(), warehouse.calendar
        )
        return run_concurrently(spark, [run_report, check_calendar])[0]

    job_params = list(signature(job).parameters.values())
    report_params = list(signature(compute).parameters.values())[2:]
    keyword_params = [
        param for param in job_params if param.kind is Parameter.KEYWORD_ONLY
    ]
    job.__signature__ = signature(compute).replace(
        parameters=[*job_params[:2], *report_params, *keyword_params]
    )
    return update_wrapper(job, compute)
