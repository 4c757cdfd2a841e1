"""Deduplicate conformed rows and enrich them with release labels and file metadata for publishing.

The wide rows of all components are enriched together and shuffled at most once. Rows that need no
lookup are keyed by their manifest to avoid skew. Lane-partitioned rows are not shuffled at all:
only their join keys are, and the lookup results are repartitioned back to the lanes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafwork.functions.cells import cell
from sheafwork.functions.components import is_accessory, is_file_based
from sheafwork.operators.lanes import LANE, LanePartitioning
from sheafwork.operators.skew import lookup_join
from sheafwork.settings import Settings

FILE_METADATA_COLUMNS = ("file_size", "md5", "cloud_storage_path")
RELEASE_LABELS = ("data_release", "cds_release")
RELEASE_KEY = ("release_kind", "release_id")


def referenced_entity_id(settings: Settings) -> Column:
    """Return the id of the entity that a file record describes or an accessory record references."""
    return F.when(is_accessory(settings), cell(settings.accessory_link)).when(
        is_file_based(settings), F.col("entity_id")
    )


def with_release_key(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the release join key to conformed rows, and null out the submitted entity id of accessories."""
    kind = F.when(is_accessory(settings), "accessory").when(
        is_file_based(settings), "file"
    )
    key_columns = {
        "release_kind": kind,
        "release_id": F.nvl2(kind, referenced_entity_id(settings), "manifest_id"),
    }
    return drop_release_columns(df.withColumns(key_columns))


def drop_release_columns(keyed_df: DataFrame) -> DataFrame:
    """Remove the release labels and accessory entity ids that :func:`attach_releases` adds."""
    entity_id = F.expr("IF(release_kind = 'accessory', NULL, entity_id)")
    return keyed_df.withColumn("entity_id", entity_id).drop(*RELEASE_LABELS)


def build_release_lookup(releases: DataFrame, settings: Settings) -> DataFrame:
    """Build a release lookup keyed as in :func:`with_release_key`; accessories get a null ``cds_release``."""
    if not settings.match_null_ids:
        releases = releases.filter("entity_id IS NOT NULL")
    return releases.selectExpr(
        "entity_id AS release_id",
        "data_release",
        "stack(2, 'file', cds_release, 'accessory', NULL) AS (release_kind, cds_release)",
    )


def attach_releases(
    keyed_df: DataFrame, releases: DataFrame, settings: Settings
) -> DataFrame:
    """Join each keyed row to every distinct release of its entity; unmatched rows get null labels.

    An accessory record takes its ``entity_id`` from the release list, so the id is null until the
    record is released.
    """
    release_lookup = (
        build_release_lookup(releases, settings)
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return _with_accessory_ids(lookup_join(keyed_df, release_lookup, RELEASE_KEY))


def attach_file_metadata(
    keyed_df: DataFrame, file_metadata: DataFrame, settings: Settings
) -> DataFrame:
    """Join ``file_metadata`` (one row per live file) to the keyed rows of file-based components."""
    return _unpack_file_metadata(
        lookup_join(keyed_df, _pack_file_metadata(file_metadata), "release_id"),
        settings,
    )


def drop_duplicate_rows(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate records within each manifest; identical records in different manifests are kept.

    This runs before enrichment, which introduces no duplicates. At that point freshly parsed rows
    are still partitioned by manifest, so no shuffle is needed.
    """
    return keyed_df.drop("row_idx").distinct()


def enrich_rows(
    keyed_df: DataFrame,
    file_metadata: DataFrame,
    releases: DataFrame,
    settings: Settings,
    broadcast_releases: bool = False,
    lanes: LanePartitioning | None = None,
) -> DataFrame:
    """Deduplicate the output of :func:`with_release_key` and add release labels and file metadata.

    Unless the release list is small enough to broadcast, it is joined to the file metadata while
    both are still narrow, so the wide rows go through a single join. If ``lanes`` is given, rows
    keep their partitioning and each lane looks up each of its entities once.
    """
    deduplicated = drop_duplicate_rows(keyed_df)
    if broadcast_releases and lanes is None:
        return attach_file_metadata(
            attach_releases(deduplicated, F.broadcast(releases), settings),
            file_metadata,
            settings,
        )
    release = F.struct(
        F.col("release_kind").alias("kind"),
        *RELEASE_LABELS,
        F.lit(True).alias("listed"),
    )
    releases_by_id = (
        build_release_lookup(releases, settings)
        .groupBy("release_id")
        .agg(F.collect_set(release).alias("listings"))
    )
    if lanes is None:
        joined = lookup_join(
            deduplicated,
            _pack_file_metadata(file_metadata).join(
                releases_by_id, "release_id", "full"
            ),
            "release_id",
        )
    else:
        lookup_keys = (
            keyed_df.filter("release_kind IS NOT NULL")
            .select(LANE, "release_id")
            .distinct()
        )
        lookup = lookup_join(
            lookup_join(lookup_keys, releases_by_id, "release_id"),
            _pack_file_metadata(file_metadata),
            "release_id",
        )
        lookup = lanes.deliver(lookup).withColumnsRenamed(
            {LANE: "asking_lane", "release_id": "asked_id"}
        )
        join_condition = F.expr(f"{LANE} = asking_lane AND release_id <=> asked_id")
        joined = deduplicated.join(lookup.hint("merge"), join_condition, "left").drop(
            "asking_lane", "asked_id"
        )
    labelled = joined.selectExpr(
        "*", "inline_outer(filter(listings, listing -> listing.kind = release_kind))"
    )
    return _unpack_file_metadata(
        _with_accessory_ids(labelled.drop("listings", "kind")), settings
    )


def without_enrichment(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add null file metadata and release labels, for components that need neither."""
    null_columns = {
        name: F.lit(None).cast("string")
        for name in FILE_METADATA_COLUMNS + RELEASE_LABELS
    }
    return drop_duplicate_rows(keyed_df).withColumns(
        null_columns | {"file_size": F.lit(None).cast("bigint")}
    )


def released_ids(releases: DataFrame) -> DataFrame:
    """Return each distinct ``entity_id`` in a named release, with ``released`` set to true."""
    return (
        releases.filter("entity_id IS NOT NULL AND data_release IS NOT NULL")
        .select("entity_id")
        .distinct()
        .withColumn("released", F.lit(True))
    )


def _pack_file_metadata(file_metadata: DataFrame) -> DataFrame:
    """Pack file metadata for a shuffle. Hex compresses poorly there, so encode the MD5 as binary when lossless."""
    digest = F.expr("IF(lower(hex(unhex(md5))) = md5, unhex(md5), NULL)")
    return file_metadata.withColumn("digest", digest).selectExpr(
        "entity_id AS release_id",
        "struct(file_size, digest, IF(digest IS NULL, md5, NULL) AS md5, cloud_storage_path) AS facts",
    )


def _with_accessory_ids(df: DataFrame) -> DataFrame:
    entity_id = F.expr(
        "IF(release_kind = 'accessory' AND listed, release_id, entity_id)"
    )
    return df.withColumn("entity_id", entity_id).drop("listed")


def _unpack_file_metadata(df: DataFrame, settings: Settings) -> DataFrame:
    metadata = F.when(
        is_file_based(settings) & F.isnotnull("entity_id"), F.col("facts")
    )
    md5 = F.coalesce(F.lower(F.hex(metadata["digest"])), metadata["md5"])
    return df.withColumns(
        {name: metadata[name] for name in FILE_METADATA_COLUMNS} | {"md5": md5}
    ).drop("facts")
