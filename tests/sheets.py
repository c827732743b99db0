"""Small hand-built sheets for tests.  All labels and figures are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cropspark.functions.cells import ROWS_SCHEMA

D = dt.date


def cell(v):
    if v is None:
        return (None, None, None)
    if isinstance(v, str):
        return (v, None, None)
    if isinstance(v, dt.date):
        return (None, None, v)
    return (None, float(v), None)


def sheet_rows(path: str, grid: list[list], width: int | None = None) -> list[tuple]:
    """Rows of one sheet: ``grid[i]`` is row ``i + 1`` from column A, padded to ``width``."""
    width = width or max(len(r) for r in grid)
    out = []
    for i, row in enumerate(grid, start=1):
        padded = list(row) + [None] * (width - len(row))
        out.append((path, i, width, [cell(v) for v in padded]))
    return out


def rows_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, ROWS_SCHEMA)


# The golden sheet: every row rule of the parser, with its expected records.
GOLDEN = [
    [None, "Mato Grosso", 0.1, 0.2, 0.3, None],
    ["Soja - Safra 2024/25", None, None, None, None, None],
    [None, "Semeadura"],
    [None, "Estado", "Semana até:", None, None, "Média 5 anos"],
    [None, None, 2024, 2025, 2025],
    [None, None, D(2024, 1, 6), D(2024, 12, 29), D(2025, 1, 5)],
    [None, "Mato Grosso", 0.9, 0.95, 1, 0.98],
    [None, "Mato G. do Sul", "-", "0,5% **", "15% (1)", "85,8% ⁽¹⁾"],
    [None, "Bahia*", 0.1, 0.2, 0.3, 0.4],
    [None, "12 estados", 0.8, 0.85, 0.9, 0.88],
    [None, "Fonte:"],
    [None, "Colheita *"],
    [None, "Goiás", 0.1, 0.2, 0.3],
    [None, "Unidade da Federação"],
    [None, None, D(2024, 1, 6), D(2025, 1, 5), D(2024, 12, 29)],
    [None, "PARANA", 0, 0.01, 0.02, 0.5],
    [None, None, None, None, D(2025, 2, 2)],
    [None, "Sorgo - Safra 2024/25"],
    [None, "Goiás", 0.1, 0.2, 56],
    [None, "Estado", None, None, None, "Média 5 anos"],
    [None, "Piauí", 0.1, 0.2, 0.3, 0.4],
    [None, None, 2024, 2025, D(2025, 3, 2)],
    [None, None, None, None, D(2025, 1, 12)],
    [None, "Piauí", 0.2, 0.3, 0.4, 0.5],
    [None, "Colheita **"],
    [None, "Piauí", 0.6, 0.7, 0.8, 0.9],
    [None, "milho 1a - safra 2024/25"],
    [None, "Bahia", 0.1, 0.2, 0.3],
    [None, "SEMEADURA"],
    [None, "Estado"],
    [None, None, None, None, D(2025, 1, 5)],
    [None, "Bahia"],
]

# (row, report_date, crop, activity, state, state_code, progress, prev_week, prev_year, five_year)
GOLDEN_RECORDS = [
    (7, D(2025, 1, 5), "soybeans", "planting", "Mato Grosso", "MT", 1.0, 0.95, 0.9, 0.98),
    (8, D(2025, 1, 5), "soybeans", "planting", "Mato Grosso do Sul", "MS", 0.15, 0.005, None, None),
    (10, D(2025, 1, 5), "soybeans", "planting", "Total", "", 0.9, 0.85, 0.8, 0.88),
    (16, D(2024, 12, 29), "soybeans", "harvest", "Paraná", "PR", 0.02, 0.01, 0.0, None),
    (19, D(2024, 12, 29), "soybeans", "harvest", "Goiás", "GO", 56.0, 0.2, 0.1, None),
    (21, D(2024, 12, 29), "soybeans", "harvest", "Piauí", "PI", 0.3, 0.2, 0.1, 0.4),
    (24, D(2025, 1, 12), "soybeans", "harvest", "Piauí", "PI", 0.4, 0.3, 0.2, 0.5),
    (26, D(2025, 1, 12), "soybeans", "harvest", "Piauí", "PI", 0.8, 0.7, 0.6, 0.9),
    (32, D(2025, 1, 5), "corn_1", "planting", "Bahia", "BA", None, None, None, None),
]
