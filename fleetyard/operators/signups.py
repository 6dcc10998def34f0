"""Eligibility of sign-up and sign-in requests against the known customer accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_eligible(requests: DataFrame, accounts: DataFrame, keys: Sequence[str],
                   active: DataFrame | None = None, kind_column: str = "kind",
                   customer_column: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """(accepted, refused) requests.

    A ``signup`` is accepted when its ``keys`` (for example customer, invoice
    and email) match a known account exactly; a ``signin`` when its customer
    is in ``active``. Other kinds are refused. Semi and anti joins keep every
    request exactly once on one side.
    """
    keys = list(keys)
    known = accounts.select(*keys).dropna().distinct()
    signups = requests.filter(F.col(kind_column) == "signup")
    signins = requests.filter(F.col(kind_column) == "signin")
    others = requests.filter(F.col(kind_column).isNull() | ~F.col(kind_column).isin("signup", "signin"))
    accepted = signups.join(known, keys, "left_semi")
    refused = signups.join(known, keys, "left_anti").unionByName(others)
    if active is not None:
        current = active.select(customer_column).dropna().distinct()
        accepted = accepted.unionByName(signins.join(current, customer_column, "left_semi"))
        refused = refused.unionByName(signins.join(current, customer_column, "left_anti"))
    else:
        refused = refused.unionByName(signins)
    return accepted, refused
