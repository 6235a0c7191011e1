"""Cells of XMLA responses: which values changed between two runs, and by how much."""

from __future__ import annotations

import re
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELLS = T.ArrayType(T.StructType().add("cell", T.LongType()).add("value", T.StringType()))
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ORDINAL = re.compile("[0-9]{1,18}")


def _is(element: ElementTree.Element, name: str) -> bool:
    return isinstance(element.tag, str) and element.tag.rpartition("}")[2] == name


@F.udf(CELLS, useArrow=True)
def response_cells(text):
    """The numbered cells of a response with their values, NULL where empty; NULL if the text is not well-formed XML."""
    try:
        root = ElementTree.fromstring(text or "")
    except ElementTree.ParseError:
        return None
    found = []
    for cell in root.iter():
        ordinal = cell.get("CellOrdinal", "")
        if _is(cell, "Cell") and _ORDINAL.fullmatch(ordinal):
            value = next((child for child in cell if _is(child, "Value")), None)
            found.append((int(ordinal), "".join(value.itertext()) or None if value is not None else None))
    return found


def changed_cells(responses: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Cells whose values differ between the runs' responses to the same query.

    Only queries with readable responses in both runs count. ``values_a`` and ``values_b``
    are the distinct values each run gave a cell; ``change`` is b minus a where each is one number.
    Values are counted once per query and cell before they are gathered, so repeated
    responses cost no more than one.
    """
    query = ["model", "query_hash"]
    in_a, in_b = F.col("run_id") == run_a, F.col("run_id") == run_b
    # a response without cells still shows that its run answered the query
    values = (responses.where((in_a | in_b) & F.col("response_text").isNotNull())
              .select(*query, "run_id", response_cells("response_text").alias("cells")).where("cells is not null")
              .select(*query, "run_id", F.explode_outer("cells").alias("c"))
              .groupBy(*query, "c.cell", "c.value").agg(F.max(in_a).alias("a"), F.max(in_b).alias("b")))
    both = values.groupBy(*query).agg(F.max("a").alias("a"), F.max("b").alias("b")).where("a and b")
    side = lambda c: F.array_sort(F.collect_set(F.when(F.col(c), F.col("value"))))
    cells = (values.where("cell is not null").groupBy(*query, "cell").agg(side("a").alias("values_a"), side("b").alias("values_b"))
             .where("values_a != values_b").join(both.select(*query), query, "left_semi"))
    one = lambda c: F.when((F.size(c) == 1) & F.get(c, F.lit(0)).rlike(NUMBER), F.get(c, F.lit(0)).try_cast("double"))
    return cells.select(*query, "cell", "values_a", "values_b", (one("values_b") - one("values_a")).alias("change"))
