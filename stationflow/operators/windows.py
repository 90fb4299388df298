"""Epoch-aligned sliding and tumbling windows on a time column.

A window is ``[window_start, window_end)``; with length W and slide S (W a
multiple of S) each row belongs to W / S windows.  Built on ``F.window``, which
Catalyst expands in the same stage (no shuffle) and which streaming queries
accept under a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.stamps import epoch_floor


def check_window(length_s: int, slide_s: int) -> None:
    """The feed's windows need a positive slide that divides the length."""
    if slide_s <= 0 or length_s <= 0 or length_s % slide_s != 0:
        raise ValueError(f"window length {length_s}s must be a positive multiple of the slide {slide_s}s")


def window_column(ts_col: str, length_s: int, slide_s: int):
    """``F.window`` for the given length and slide (tumbling when they are equal)."""
    check_window(length_s, slide_s)
    if length_s == slide_s:
        return F.window(ts_col, f"{length_s} seconds")
    return F.window(ts_col, f"{length_s} seconds", f"{slide_s} seconds")


def pane_of(ts_col: str, slide_s: int):
    """Start of the slide-long pane holding a time; all times of a pane lie in the same windows."""
    return epoch_floor(F.col(ts_col), slide_s)


def assign_windows(df: DataFrame, ts_col: str, length_s: int, slide_s: int) -> DataFrame:
    """One row per (row, window containing it), with window_start and window_end.

    Rows with a null time fall in no window.
    """
    w = window_column(ts_col, length_s, slide_s).alias("_w")
    return df.select("*", w).select(
        *[F.col(c) for c in df.columns],
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    )
