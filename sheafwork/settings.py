"""Per-deployment settings for refresh jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import datetime

# Cell values parsed as null, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Substrings of a component name that mark it as file-based, meaning its records describe stored files.
ASSAY_TOKENS = ("Level", "Auxiliary", "Other", "ExSeq", "Experiment")

# Attributes whose valid values collide with component names and must not be expanded into columns.
UNEXPANDED_ATTRIBUTES = ("Data Type", "Assay Type")

# Parent references that the templates omit, but that centers submit and consumers need.
EXTRA_ATTRIBUTES = {
    "BulkRNA-seqLevel2": ("Parent Biospecimen ID",),
    "BulkWESLevel2": ("Parent Biospecimen ID",),
    "ImagingLevel2": ("Parent Data File ID",),
}

# Sandbox projects, whose files are never published.
TEST_PROJECTS = ("ent91", "ent92", "ent93", "ent94", "ent95")

SELECTION_POLICIES = ("max_id", "modified")


@dataclass(frozen=True)
class Settings:
    """Settings shared by every job.

    Attributes:
        centers: Mapping of approved center names to codes. If None, read from the ``centers`` table.
        extra_descriptions: Descriptions of columns that the data model doesn't describe. If None,
            read from the ``extra_descriptions`` table.
        excluded_projects: Projects whose files are ignored.
        manifest_marker: File name substring that identifies a manifest.
        selection_policy: How a folder's manifest is selected: ``max_id`` or ``modified``.
        as_of: Cutoff for a point-in-time rebuild. Only manifests uploaded before it are included.
        null_tokens: Cell values parsed as null.
        guess_types: Infer numeric and boolean columns per file and normalize them (``007`` to ``7``).
        assay_tokens: Substrings of a component name that mark it as file-based.
        accessory_component: The component whose records reference other entities.
        accessory_link: The attribute that holds the referenced entity ID.
        unexpanded_attributes: Attributes whose valid values are not expanded into columns.
        extra_attributes: Columns to retain per component, in addition to those in the data model.
        match_null_ids: Whether records with a null ID match release rows with a null ID.
        default_description: Fallback description for undocumented columns.
        description_limit: Maximum description length in the warehouse, in code points.
        concurrent_writes: Maximum number of tables written concurrently.
        buckets: Number of buckets for full-refresh tables or streaming state. Updates touch only
            the buckets that change. If None, derived from the row count.
    """

    centers: Mapping[str, str] | None = None
    extra_descriptions: Mapping[str, str | None] | None = None
    excluded_projects: Sequence[str] = TEST_PROJECTS
    manifest_marker: str = "storage_manifest"
    selection_policy: str = "max_id"
    as_of: datetime | None = None
    null_tokens: Sequence[str] = NULL_TOKENS
    guess_types: bool = False
    assay_tokens: Sequence[str] = ASSAY_TOKENS
    accessory_component: str = "AccessoryManifest"
    accessory_link: str = "Accessory Entity ID"
    unexpanded_attributes: Sequence[str] = UNEXPANDED_ATTRIBUTES
    extra_attributes: Mapping[str, Sequence[str]] = field(
        default_factory=EXTRA_ATTRIBUTES.copy
    )
    match_null_ids: bool = True
    default_description: str = "Description unavailable."
    description_limit: int = 1024
    concurrent_writes: int = 8
    buckets: int | None = None

    def __post_init__(self) -> None:
        if self.selection_policy not in SELECTION_POLICIES:
            raise ValueError(
                f"selection_policy must be one of {', '.join(SELECTION_POLICIES)}"
            )
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone, as in 2024-01-01T00:00:00+00:00")
        for name in (
            "excluded_projects",
            "null_tokens",
            "assay_tokens",
            "unexpanded_attributes",
        ):
            if isinstance(getattr(self, name), str):
                raise ValueError(f"{name} must be a list of texts, not one text")

    def is_enriched(self, component: str) -> bool:
        """Return whether a component's table is enriched from the catalog or the release list."""
        is_file_based = any(token in component for token in self.assay_tokens)
        return is_file_based or component == self.accessory_component

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for omitted keys."""
        values = json.loads(text)
        unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        if values.get("as_of") is not None:
            values["as_of"] = datetime.fromisoformat(values["as_of"])
        return cls(**values)


DEFAULTS = Settings()
