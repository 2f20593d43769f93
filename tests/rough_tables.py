"""Helpers that generate dirty and empty copies of the test tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_UNMODIFIED_TABLES = ("nation", "region")
_TABLES_WITHOUT_KEY = ("trending_videos", "grade_distributions", "lineitem")
_NON_NULLABLE_COLUMNS = ("course_uuid", "json_text")


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, duplicating non-key values across about a third of the rows and injecting nulls and NaNs."""
    rng = np.random.default_rng(9)
    for path in sorted(Path(source_dir).glob("*.parquet")):
        table = pq.read_table(path)
        if path.stem not in _UNMODIFIED_TABLES:
            num_rows = table.num_rows
            row_indices = np.where(rng.random(num_rows) < 1 / 3, 0, np.arange(num_rows))
            for col_index, field in enumerate(table.schema):
                if col_index == 0 and path.stem not in _TABLES_WITHOUT_KEY:
                    continue
                null_rate = (
                    0
                    if col_index == 0 or field.name in _NON_NULLABLE_COLUMNS
                    else 0.3 / table.num_columns
                )
                values = table[col_index]
                if pa.types.is_float64(field.type):
                    values = pa.array(
                        np.where(
                            rng.random(num_rows) < null_rate / 4,
                            np.nan,
                            values.to_numpy(),
                        )
                    )
                table = table.set_column(
                    col_index,
                    field.name,
                    values.take(
                        pa.array(row_indices, mask=rng.random(num_rows) < null_rate)
                    ),
                )
        # Disable Parquet statistics: they ignore NaN, so readers that rely on them can return wrong results.
        pq.write_table(table, target_dir / path.name, write_statistics=False)
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for path in Path(source_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), target_dir / path.name)
    return str(target_dir)
