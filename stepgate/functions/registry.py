"""Registry of the transformations that config rows can reference by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stepgate.functions.transformations import BUILT_INS

Transformation = Callable[..., DataFrame]


class Registry(dict[str, Transformation]):
    """Mapping of names to transformations, initialized with the built-ins.

    A transformation takes a dict from source alias to DataFrame, plus the step's JSON arguments as
    keyword arguments, and returns a DataFrame.
    """

    def __init__(self, *transformations: Transformation):
        super().__init__(BUILT_INS)
        for transformation in transformations:
            self.register(transformation)

    def register(
        self,
        transformation: Transformation | None = None,
        *,
        name: str | None = None,
        replace: bool = False,
    ):
        """Register a function under its own name or under `name`. Works as a decorator, with or without arguments."""
        if transformation is None:
            return lambda function: self.register(function, name=name, replace=replace)
        name = name or transformation.__name__
        if not replace and self.get(name, transformation) is not transformation:
            raise ValueError(
                f"Another transformation is already registered as {name!r}; pass replace=True"
            )
        self[name] = transformation
        return transformation


default_registry = Registry()
register = default_registry.register
