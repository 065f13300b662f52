"""Helpers for capturing physical plans as text."""

from contextlib import redirect_stdout
from io import StringIO


def initial_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def final_plan(df) -> str:
    """Execute the DataFrame and return the final plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return initial_plan(df).partition("== Initial Plan ==")[0]
