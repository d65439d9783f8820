"""Helpers for expressions on arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    Spark evaluates what a lambda refers to again for every element. A lambda's own
    variable is a finished value, so ``value`` is passed as one.
    """
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 512) -> Column:
    """0, then the running result after each of ``values``, whole numbers from 0 on.

    ``combine`` adds or takes the larger one: the order of grouping must not matter. An array
    that grows by one element is copied each time, so blocks are worked out by themselves and
    then carried on from the results of the blocks before.
    """
    def grown(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array(F.lit(0)), lambda done, n: F.concat(
            done, F.array(combine(F.element_at(done, -1), n))))

    def carried(blocks: Column) -> Column:
        ends = grown(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return bound(ends, lambda before: F.concat(F.array(F.lit(0)), F.flatten(F.transform(
            blocks, lambda b, k: F.transform(F.slice(b, 2, block), lambda n: combine(F.get(before, k), n))))))

    def blocks_of(numbers: Column) -> Column:
        last = F.floor(F.greatest(F.size(numbers) - 1, F.lit(0)) / block).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: grown(F.slice(numbers, k * block + 1, block)))

    return bound(values, lambda numbers: bound(blocks_of(numbers), carried))
