"""Consolidate CSV metadata manifests into one documented table per record type."""

from sheafwork.plans.consolidation import Consolidation, parsed_once
from sheafwork.plans.refresh import refresh
from sheafwork.plans.single_tables import refresh_tables
from sheafwork.session import build_session
from sheafwork.settings import Settings
from sheafwork.sources.inputs import MissingInput
from sheafwork.sources.warehouse import Warehouse

__all__ = [
    "Consolidation",
    "MissingInput",
    "Settings",
    "Warehouse",
    "build_session",
    "parsed_once",
    "refresh",
    "refresh_tables",
]
