"""Business constants of the sales, purchasing and stock-transfer warehouse.

They are kept together so a deployment can see, and override, every value
that shapes a result. :class:`Rules` bundles them for the silver transforms.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Item group names that keep their own bucket; every other group is "Others".
BUCKET_GROUPS = ("IA", "OMNI")
OTHER_BUCKET = "Others"

# Inventory segments: the IA bucket, and everything else together.
IA_SEGMENT = "IA"
OTHER_SEGMENT = "OMNI/Others"

# Defaults for labels that a lookup did not resolve.
BLANK = "<BLANK>"
BRANCH = "Branch"
NO_GROUP_CODE = "0"

# Sales document numbers excluded from reporting, compared as integers.
EXCLUDED_DOC_NUMS = (80002985, 80002986, 80002987)

# Document numbering series left out of purchases: head office.
EXCLUDED_SERIES = ("HO",)

# The text some source rows carry instead of an item code.
NULL_ITEM_TEXT = "NULL"

# Live documents only.
LIVE = "N"
OPEN = "O"

# Labels and document-number prefixes of the two sales branches.
INVOICE_LABEL, INVOICE_PREFIX = "Invoice", "IN "
CREDIT_LABEL, CREDIT_PREFIX = "Credit", "CN "

# A missing header version counts as this moment when versions are compared.
VERSION_FLOOR = dt.datetime(1900, 1, 1)

# Extraction runs are numbered by day; run 1 took place on the day after this one.
FIRST_RUN_EVE = dt.date(2022, 12, 31)


@dataclass(frozen=True)
class Rules:
    """Overridable constants used by the silver transforms."""

    bucket_groups: tuple[str, ...] = BUCKET_GROUPS
    excluded_doc_nums: tuple[int, ...] = EXCLUDED_DOC_NUMS
    excluded_series: tuple[str, ...] = EXCLUDED_SERIES
    blank: str = BLANK
    branch: str = BRANCH


DEFAULT_RULES = Rules()
