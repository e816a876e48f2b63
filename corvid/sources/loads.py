"""Tables that grow load by load, where a load counts whole or not at all::

    load=<name>-<attempt>/   the data of one load
    _loads/<name>            names the attempt that counts

A load counts once its file under ``_loads`` is written, after its data.  One that broke off before is
invisible and runs again under a new name; one that counts is not run again.  One writer at a time may add
loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from corvid.sources import storage


def is_loaded(spark: SparkSession, table: str, load: str) -> bool:
    """Whether ``load`` counts."""
    return storage.exists(spark, f"{table}/_loads/{load}")


def new_attempt(load: str) -> str:
    """A folder name for the data of one attempt at ``load``."""
    return f"load={load}-{uuid.uuid4().hex[:8]}"


def finish_load(spark: SparkSession, table: str, load: str, attempt: str) -> None:
    """Let ``attempt`` count, whose data is written."""
    storage.write_text(spark, f"{table}/_loads/{load}", attempt)


def finished_attempts(spark: SparkSession, table: str) -> list[str]:
    """The attempts that count, in order of their loads' names."""
    loads = sorted(name for name in storage.child_names(spark, f"{table}/_loads") if not name.startswith("."))
    return [storage.read_text(spark, f"{table}/_loads/{name}") for name in loads]
