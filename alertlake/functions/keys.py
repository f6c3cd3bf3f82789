"""The surrogate key of a fact row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_id(alert_id: Column | str, zone: Column | str) -> Column:
    """Lower-case hex MD5 of ``coalesce(alert_id, '')`` immediately followed by
    ``coalesce(zone, '')`` (UTF-8).

    There is no separator, so ('ab', 'c') and ('a', 'bc') share a key, and the
    key is never NULL. This is the key the production table is deduplicated on.
    """
    a = F.col(alert_id) if isinstance(alert_id, str) else alert_id
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.md5(F.concat(F.coalesce(a, F.lit("")), F.coalesce(z, F.lit(""))))
