"""Unicode normalisation.

Spark SQL has no normalisation function, so NFC runs as an Arrow-batched
pandas UDF; it is the only Python step and touches one column.  The UDF body
is built inside ``nfc`` so that it is shipped to executors by value and does
not need this package installed there.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def nfc(text: Column | str) -> Column:
    """Canonical composition (NFC) of a string column."""

    @F.pandas_udf(StringType())
    def _nfc(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)

    return _nfc(F.col(text) if isinstance(text, str) else text)
