"""Applying a Python text function to a column, one text at a time, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: ASCII white space, the separator of words in most text statistics.
BLANKS = " \t\n\v\f\r"

def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions and numbers in circles are none."""
    return any(map(str.isalpha, text))


def per_text(make: Callable[[], Callable[[str], tuple]], returns: str | StructType) -> Callable[..., Column]:
    """A column function that maps a text column to a struct with the fields of ``returns``.

    ``make`` runs once in every task (it loads models or automata) and gives the function that
    turns one text into the field values.  A null text counts as the empty text.  The result is
    marked non-deterministic only to keep the optimizer from computing it twice.
    """
    struct = returns if isinstance(returns, StructType) else StructType.fromDDL(returns)
    fields = [pa.field(f.name, to_arrow_type(f.dataType)) for f in struct.fields]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for texts in batches:
            rows = [one(text.as_py() or "") for text in texts]
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.StructArray.from_arrays(
                [pa.array(list(values), field.type) for values, field in zip(columns, fields)], fields=fields
            )

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=struct).asNondeterministic()
