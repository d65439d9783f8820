"""Cubes published as JSON documents: one dense list of values for all cells.

A document lists its dimensions with their members, and then one value for every
combination of members, the last dimension varying fastest. A value's position thus
names its member in every dimension. Documents order their dimensions differently, so
each one gives every dimension a stride of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FORM = ("dimensions array<struct<id string, members array<struct<code string, label string>>>>, "
         "observations array<bigint>, _broken string")

# Why a document is unusable.
NOT_JSON, OTHER_FORM, OTHER_DIMENSIONS, WRONG_COUNT = "not_json", "other_form", "other_dimensions", "wrong_count"


def _fault(dimensions: Sequence[str]) -> Column:
    """The first thing that is wrong with a parsed document; null for a usable one."""
    dims, values = F.col("doc.dimensions"), F.col("doc.observations")
    ids = F.transform(dims, lambda d: d["id"])
    complete = F.forall(dims, lambda d: d["id"].isNotNull() & d["members"].isNotNull() & F.forall(
        d["members"], lambda m: F.coalesce(m["code"].isNotNull() & m["label"].isNotNull(), F.lit(False))))
    cells = F.aggregate(dims, F.lit(1.0), lambda n, d: n * F.size(d["members"]))
    # In brackets, so that anything after the object is a fault too.
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    return (F.when(whole.isNull() | (F.trim("body") == "") | F.try_variant_get(whole, "$[1]", "variant").isNotNull(), NOT_JSON)
            .when(F.col("doc._broken").isNotNull() | dims.isNull() | values.isNull()
                  | ~F.coalesce(complete, F.lit(False)), OTHER_FORM)
            .when(F.array_sort(ids) != F.lit(sorted(dimensions)), OTHER_DIMENSIONS)
            .when(cells != F.size(values), WRONG_COUNT))


def parsed_documents(documents: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Parse the column ``body`` into ``doc`` and add ``reason``, null for a usable document.

    A body that was cut off is ``not_json``. Other columns stay.
    """
    form = F.from_json("body", _FORM, {"columnNameOfCorruptRecord": "_broken"})
    # As the only element of a list, the document is parsed once, whatever is asked of it.
    return (documents.select("*", F.explode(F.array(form)).alias("doc"))
            .withColumn("reason", _fault(dimensions)))


def cells(parsed: DataFrame, dimensions: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per cell of every usable document: ``<dimension>_CODE``, ``_en`` and ``OBS_VALUE``.

    ``keep`` names columns of the document that each of its cells gets.
    """
    dims = F.col("doc.dimensions")
    ids, sizes = F.transform(dims, lambda d: d["id"]), F.transform(dims, lambda d: F.size(d["members"]))
    usable = parsed.where(F.col("reason").isNull())
    for k, name in enumerate(dimensions):
        at = F.array_position(ids, name).cast("int")
        stride = F.aggregate(F.slice(sizes, at + 1, len(dimensions)), F.lit(1), lambda n, size: n * size)
        usable = usable.withColumns({f"_members{k}": F.element_at(dims, at)["members"], f"_stride{k}": stride})
    steps = [c for k in range(len(dimensions)) for c in (f"_members{k}", f"_stride{k}")]
    exploded = usable.select(*keep, *steps, F.posexplode("doc.observations").alias("_at", "OBS_VALUE"))
    columns = []
    for k, name in enumerate(dimensions):
        member = F.get(f"_members{k}", F.expr(f"cast(_at div _stride{k} % size(_members{k}) as int)"))
        columns += [member["code"].alias(f"{name}_CODE"), member["label"].alias(f"{name}_en")]
    return exploded.select(*keep, *columns, "OBS_VALUE")
