"""Running positions over long arrays, for marking and cutting texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements handled before their results are set aside. Appending to one array
# copies it each time, which would take quadratic time.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], results: str) -> Column:
    """Goes through an array with a position that starts at 0, and returns a struct:
    the last position, ``at``, and all results in order, ``out``.

    ``step`` takes the position and an element and returns the next position and an
    array of results, whose SQL type is ``results``."""
    return once(items, lambda held: _walk(held, step, results))


def _walk(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], results: str) -> Column:
    none = F.array().cast(results)

    def one(state: Column, item: Column) -> Column:
        at, out = step(state["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(state["out"], out).alias("out"))

    def reached(blocks: Column) -> Column:
        return F.coalesce(F.try_element_at(blocks, F.lit(-1))["at"], F.lit(0))

    def block(done: Column, first: Column) -> Column:
        start = F.struct(reached(done).alias("at"), none.alias("out"))
        return F.concat(done, F.array(F.aggregate(F.slice(items, first, F.lit(BLOCK)), start, one)))

    firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(firsts, F.array().cast(f"array<struct<at:int,out:{results}>>"), block, lambda done: F.struct(
        reached(done).alias("at"), F.flatten(F.transform(done, lambda b: b["out"])).alias("out")))


def rest_joined(text: Column, walked: Column) -> Column:
    """The parts that a walk over a text has kept, and the text after its last position, as one text."""
    return once(walked, lambda w: F.concat(F.array_join(w["out"], ""), F.substring(text, w["at"] + 1, F.length(text))))
