"""Page URL parts."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(col: Column | str) -> Column:
    """Lower-cased host: after the first ``://`` (from the start if none) up
    to the first ``/``, ``?``, ``#`` or ``:``."""
    c = F.col(col) if isinstance(col, str) else col
    rest = F.when(F.instr(c, "://") > 0, F.split(c, "://", 2)[1]).otherwise(c)
    return F.lower(F.regexp_extract(rest, r"^([^/?#:]*)", 1))


def host_tails(host: Column) -> Column:
    """All label suffixes of a host: ``a.b.co.uk`` gives ``a.b.co.uk``,
    ``b.co.uk``, ``co.uk``, ``uk`` (with their label counts)."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.struct(
            F.array_join(F.slice(labels, i, n - i + 1), ".").alias("tail"),
            (n - i + 1).alias("n_labels")))
