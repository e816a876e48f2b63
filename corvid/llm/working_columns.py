"""Operators that return their caller's columns, whatever those are named.

The columns that an operator adds for its own work start with an underscore.  So may columns of the caller,
such as the ``_id`` of exported documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_callers_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Rename the first argument's columns that start with an underscore while ``operator`` works.

    Arguments that name such a column are renamed with it.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        prefix = "aside"
        while any(name.lower().startswith(prefix) for name in docs.columns):
            prefix += "_"
        aside = {name: f"{prefix}{k}" for k, name in enumerate(docs.columns) if name.startswith("_")}
        if not aside:
            return operator(docs, *args, **kwargs)

        def renamed(value):
            return aside.get(value, value) if isinstance(value, str) else value

        found = operator(docs.withColumnsRenamed(aside), *map(renamed, args), **{name: renamed(value) for name, value in kwargs.items()})
        return found.withColumnsRenamed({new: name for name, new in aside.items()})

    return run
