"""Link handling.  A record's ``links.link`` is a list of ``{rel, href}``; the
text after the last ``/`` of ``href`` is the id of the linked record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix the API puts before a publication id in a project's PUBLICATION links.
PUBLICATION_PREFIX = "http://grants.example.net/api/outcomes/publications/"


def link_target(links: Column, rel: str) -> Column:
    """Id targeted by the first link with ``rel``: text after the last ``/`` of its href.

    Null if ``links`` or its list is null or no link has that rel; the empty
    string when the href ends in ``/``.
    """
    first = F.get(F.filter(links.getField("link"), lambda x: x["rel"] == F.lit(rel)), 0)
    return F.substring_index(first["href"], "/", -1)


def link_targets(links: Column, rel: str) -> Column:
    """Ids of every link with ``rel``, in link order with repeats; null for a null list."""
    return F.transform(
        F.filter(links.getField("link"), lambda x: x["rel"] == F.lit(rel)),
        lambda x: F.substring_index(x["href"], "/", -1),
    )


def link_targets_without_prefix(links: Column, rel: str, prefix: str = PUBLICATION_PREFIX) -> Column:
    """Hrefs of every link with ``rel`` with a leading ``prefix`` removed.

    Order and repeats are kept, an href without the prefix (``https://`` for
    instance) stays whole, and no matching link gives ``[]``.
    """
    n = len(prefix)
    hrefs = F.transform(
        F.filter(links.getField("link"), lambda x: x["rel"] == F.lit(rel)),
        lambda x: F.when(x["href"].startswith(prefix), F.substring(x["href"], n + 1, 1 << 30)).otherwise(x["href"]),
    )
    return F.coalesce(hrefs, F.array().cast("array<string>"))
