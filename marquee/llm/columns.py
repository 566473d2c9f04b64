"""Columns of a caller's table whose names an operator needs for itself."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(*names: str) -> Callable:
    """Let an operator on documents use ``names`` for its own columns.

    Columns of these names in its first argument are renamed before it runs,
    and get their names back in its result.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **settings) -> DataFrame:
            aside = {name: f"own {name}" for name in names if name in docs.columns}
            if not aside:
                return operator(docs, *args, **settings)
            found = operator(docs.withColumnsRenamed(aside), *args, **settings)
            return found.withColumnsRenamed({new: name for name, new in aside.items()})

        return run

    return decorate
