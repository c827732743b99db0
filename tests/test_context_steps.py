"""The context that each row takes from the rows above it, on a hand-written sheet."""

from __future__ import annotations

import datetime as dt

import pytest

from cropspark.operators import blocks
from cropspark.operators.vocab import Lookups
from tests.sheets import rows_df, sheet_rows

FIRST, SECOND = dt.date(2025, 1, 4), dt.date(2025, 1, 11)

# Labels and figures are made up for the test.
SHEET = [
    [None, "Semeadura"],  # 1: a marker above the first known crop header starts no section
    ["Sorgo - Safra 2024/25"],  # 2: unknown crop
    ["Soja - Safra 2024/25"],  # 3
    [None, "Bahia", 0.1, 0.2, 0.3],  # 4: no marker yet
    [None, "Semeadura"],  # 5
    [None, "Estado", None, None, None, "Média 5 anos"],  # 6
    [None, None, 2024, 2025, 2025],  # 7: year labels below a table header are skipped
    [None, None, None, SECOND, FIRST],  # 8: the right-most date counts, not the latest
    [None, "Bahia", 0.1, 0.2, 0.3],  # 9
    [None, None, None, None, SECOND],  # 10: a second date row is not accepted
    ["Sorgo - Safra 2024/25"],  # 11: changes nothing
    [None, "MATOPIBA", 0.1, "n.d.", 0.3],  # 12: unknown label
    [None, "Colheita *"],  # 13
    [None, "Bahia", 0.4, 0.5, 0.6],  # 14: no date yet
    ["Milho 1ª - Safra 2024/25"],  # 15: clears the activity
    [None, "Bahia"],  # 16
]


@pytest.mark.parametrize("block_rows", [1 << 15, 3])
def test_context_of_every_row(spark, vocab, block_rows):
    rows = rows_df(spark, sheet_rows("2025/a.xlsx", SHEET, width=6))
    views = blocks.context_views(blocks.context(rows, Lookups(*vocab), block_rows=block_rows))
    found = {name: {r.row_idx: tuple(r)[2:] for r in view.collect()} for name, view in views.items()}
    assert found["fill_crop"] == {i: ("soybeans" if i < 15 else "corn_1", "2024/25") for i in range(3, 17)}
    assert found["fill_activity"] == {i: ("planting", 2) for i in range(5, 13)} | {i: ("harvest", 3) for i in (13, 14)}
    assert found["fill_layout"] == {i: (5 < i < 13,) for i in range(5, 15)}
    assert found["bind_dates"] == {i: (FIRST,) for i in (9, 10, 12)}


def test_rejected_values(spark, vocab):
    rows = rows_df(spark, sheet_rows("2025/a.xlsx", SHEET, width=6))
    found = {tuple(r) for r in blocks.rejected_values(rows, Lookups(*vocab)).collect()}
    assert found == {("crop", "Sorgo", 2), ("label", "MATOPIBA", 1)}


def test_context_is_settled_among_the_rows_that_change_it(spark, vocab):
    rows = rows_df(spark, sheet_rows("2025/a.xlsx", SHEET, width=6))
    events = blocks.event_context(blocks.classified_table(rows, Lookups(*vocab)), block_rows=3)
    assert sorted(r.row_idx for r in events.collect()) == [1, 3, 5, 6, 8, 10, 13, 15]
