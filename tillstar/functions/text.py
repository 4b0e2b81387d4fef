"""String fitting and label folding.

Stored text columns have a declared width. Fitting a value follows SQL
explicit-cast rules: a ``char(n)`` value is cut to ``n`` characters or padded
with spaces on the right, and a ``varchar(n)`` value is cut to ``n``. Widths
count Unicode code points, so a decomposed accented letter counts its
combining mark. Fitting never rejects a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fit_char(c: Column, n: int) -> Column:
    """Cut to ``n`` characters, or right-pad with spaces to ``n``."""
    return F.rpad(c, n, " ")


def fit_varchar(c: Column, n: int) -> Column:
    """Cut to at most ``n`` characters."""
    return F.substring(c, 1, n)


def fold_label(c: Column) -> Column:
    """Canonical form for spotting label variants.

    Composed Unicode form (NFC), white space removed at both ends, letters
    case-folded. ``'Card '``, ``'card'`` and ``'CARD'`` fold alike, and a
    decomposed accented name folds like its composed spelling.
    """
    return _fold_udf(c)


def _fold_batch(s):
    import unicodedata

    def fold(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip().casefold()

    return s.map(fold)


# Unicode normalization and full case folding have no JVM-side builtin, so
# this one small helper runs as an Arrow-batched pandas UDF.
_fold_udf = F.pandas_udf(_fold_batch, StringType())
