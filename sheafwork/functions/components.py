"""Predicates on the component name that determine how its table is enriched."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheafwork.functions.text import sql_text
from sheafwork.settings import Settings


def is_component(name: str) -> Column:
    """Check whether the ``component`` column exactly matches ``name``."""
    return F.expr(f"component = {sql_text(name)}")


def is_file_based(settings: Settings) -> Column:
    """Check whether ``component`` contains an assay token, meaning its records describe stored files."""
    conditions = [
        f"contains(component, {sql_text(token)})" for token in settings.assay_tokens
    ]
    return F.expr(" OR ".join(conditions) or "false")


def is_accessory(settings: Settings) -> Column:
    """Check whether ``component`` is the accessory component, whose records reference other entities."""
    return is_component(settings.accessory_component)
