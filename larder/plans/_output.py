"""Output folders of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from larder.session import work_dir


class RejectedRows(ValueError):
    """An all-or-nothing job met rows that break a rule."""


def output_dir(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a new folder for this run under the shared working folder."""
    if out:
        return out.rstrip("/")
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
