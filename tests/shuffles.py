"""Helpers for finding shuffled columns in a DataFrame's physical plan."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_shuffled_columns(df: DataFrame) -> set[str]:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))
