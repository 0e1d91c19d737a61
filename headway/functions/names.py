"""Names as people search for them."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.operators._util import ship_by_value

# All characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def clean_name(name: str | None) -> str | None:
    """The name in lower case and composed form (NFC), without white space at its ends; null stays null."""
    if name is None:
        return None
    # Composed before and after: a mark may join its letter only once that is small.
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).strip(WHITE_SPACE)


def search_name(name: Column) -> Column:
    """:func:`clean_name` for a column, batch by batch, as Spark has no function for composed forms."""
    ship_by_value(sys.modules[__name__])

    @F.pandas_udf("string")
    def cleaned(names: pd.Series) -> pd.Series:
        return names.map(clean_name, na_action="ignore")

    return cleaned(name)
