"""Text normalization that Spark's built-in functions cannot express.

Unicode NFKC normalization has no Catalyst expression, so keywords are
normalized in an Arrow-batched pandas UDF.  Callers apply it after a
pre-aggregation, so it runs once per distinct text rather than once per log.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so executors need
# only pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(text: str | None) -> str | None:
    """NFKC form, lower case, white-space runs collapsed to one space, ends trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@pandas_udf(StringType())
def _normalize_series(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_text, na_action="ignore")


def normalize_keyword(text: Column) -> Column:
    return _normalize_series(text)
