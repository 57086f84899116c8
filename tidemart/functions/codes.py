"""Decoding integer codes to labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_codes(c, mapping: dict, default=None) -> Column:
    """Code to label through a literal map; unknown or NULL codes give ``default``.

    The map is a literal in the plan, evaluated inside generated code: no
    join, no Python.
    """
    col = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    label = F.try_element_at(m, col)
    return label if default is None else F.coalesce(label, F.lit(default))


decode = decode_codes

# Order status codes of the marketplace and their labels.
ORDER_STATUS = {30: "paid", 40: "shipped", 50: "received", 60: "settled", 80: "invalid"}
SEND_STATUS = {0: "unshipped", 1: "shipped"}
ACCOUNT_STATUS = {1: "authorized", 0: "unauthorized"}
ANCHOR_STATUS = {1: "active", 2: "terminating", 3: "terminated"}
LINE = {0: "special", 1: "live", 2: "clip", 3: "other"}
LINK_STATUS = {0: "pending", 1: "approved", 2: "rejected"}
USER_STATUS = {1: "active", 0: "disabled", 2: "disabled"}
SUPPLIER_STATUS = {-1: "draft", 0: "pending", 1: "first review failed", 2: "first review passed",
                   3: "failed", 4: "failed finally", 5: "approved", 13: "back to first review",
                   14: "withdrawn"}
PRODUCT_STATUS = {-1: "draft", 0: "pending", 1: "first review failed", 2: "first review passed",
                  3: "QC failed", 4: "QC failed finally", 5: "QC passed",
                  6: "awaiting cost review", 7: "special approval failed",
                  8: "special approval passed", 9: "cost failed", 10: "cost passed",
                  11: "stocked", 12: "refused", 13: "back to first review", 14: "withdrawn"}
ACTIVITY_TYPE = {1: "ordinary", 2: "exclusive", 3: "co-op recruiting"}
ACTIVITY_STATUS = {1: "unpublished", 2: "published", 3: "promoting", 4: "expired"}
AUDIT_STATUS = {1: "pending", 2: "approved", 3: "rejected", 5: "expired"}
REVIEW_ACT = {0: "first review_BD", 1: "second review_QC", 2: "second review_lead",
              3: "final review_cost", 4: "stock in", 5: "anchor selection_out",
              6: "anchor selection_return", 7: "link review", 8: "migration return",
              9: "shelf change"}
REVIEW_RESULT = {0: "pending", 1: "rejected", 3: "rejected", 7: "rejected", 9: "rejected",
                 4: "rejected finally", 2: "passed", 5: "passed", 8: "passed", 10: "passed",
                 6: "awaiting cost review"}
# Severity letters of deny reason levels 1 to 4.
SEVERITY = {1: "S", 2: "A", 3: "B", 4: "C"}
