"""The stages of the refresh pipeline, shared by every job."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafwork.functions.components import is_file_based
from sheafwork.functions.files import has_manifest_name
from sheafwork.operators import (
    catalog,
    conform,
    dictionary,
    discovery,
    enrich,
    model,
    parsing,
    validation,
)
from sheafwork.operators.lanes import LanePartitioning, get_lane_columns
from sheafwork.settings import DEFAULTS, Settings
from sheafwork.sources.inputs import Inputs, Source, locate_tables
from sheafwork.sources.manifest_files import read_texts
from sheafwork.sources.scratch import WIDE_CODEC, materialize
from sheafwork.sources.warehouse import buckets_for

ADDRESSES = "manifest_addresses"
"""Source key for the storage locations of uploaded files, as an alternative to ``manifest_files``."""

# Up to this stored size, shuffling the CSV text is faster than building a prefilter for it.
UNFILTERED_TEXT_BYTES = 32 << 20

# A lane must be small enough to sort in a task's memory, but every lane adds a file per component.
_FEWEST_LANE_MANIFESTS = 1 << 10
_MOST_LANE_MANIFESTS = 1 << 14
_MOST_LANE_BYTES = 16 << 20
# Approximate ratio of uncompressed CSV bytes to stored bytes.
_TEXT_COMPRESSION_RATIO = 4


class Consolidation:
    """Expose every stage between the inputs and the published rows as a lazy DataFrame.

    Nothing is computed or cached here. A job uses the stages it needs, and Spark prunes the rest.

    Args:
        in_lanes: Partition the CSV text by :attr:`lanes` as it is fetched. Use this for jobs that store
            the combined rows, which can then be written to their buckets without being shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        settings: Settings = DEFAULTS,
        in_lanes: bool = False,
    ) -> None:
        self._spark = spark
        self._in_lanes = in_lanes
        self.settings = settings
        self.inputs = Inputs(spark, source, settings)
        self.addresses = locate_tables(source).get(ADDRESSES)
        self._stored_manifests = locate_tables(source).get(
            _validation_cache_key(source, settings)
        )

    @cached_property
    def live_files(self) -> DataFrame:
        """The catalog's files outside the excluded projects."""
        return catalog.filter_catalog(self.inputs["file_catalog"], self.settings)

    @cached_property
    def approved_projects(self) -> DataFrame:
        """The ``center`` and ``center_code`` of each project that belongs to an approved center."""
        approved = catalog.approved_projects(
            self.inputs["projects"], self.inputs["centers"]
        )
        return self.inputs.lookup(approved, "projects", "centers")

    @cached_property
    def located_files(self) -> DataFrame:
        """The live files with their ``center``, which is null outside the approved centers."""
        return self.live_files.join(self.approved_projects, "project_id", "left")

    @cached_property
    def center_files(self) -> DataFrame:
        """The live files of approved centers, including manifests."""
        return self.live_files.join(self.approved_projects, "project_id")

    @cached_property
    def data_files(self) -> DataFrame:
        """The live non-manifest files of approved centers, which manifests are expected to describe."""
        return self.center_files.filter(~has_manifest_name(self.settings))

    @cached_property
    def releases(self) -> DataFrame:
        """The release list as a lookup table."""
        return self.inputs.lookup(self.inputs["released_entities"], "released_entities")

    @cached_property
    def released_ids(self) -> DataFrame:
        """Each ``entity_id`` that is part of a named release, with ``released`` set to true."""
        return enrich.released_ids(self.releases)

    @cached_property
    def terms(self) -> DataFrame:
        """The parsed terms of the data model."""
        return model.parse_model_terms(self.inputs["data_model"])

    @cached_property
    def controlled_terms(self) -> DataFrame:
        """The ``label`` and ``valid_values`` of the terms that have a controlled vocabulary."""
        controlled = self.terms.filter("size(valid_values) > 0").select(
            "label", "valid_values"
        )
        return self.inputs.lookup(controlled, "data_model")

    @cached_property
    def requirements(self) -> DataFrame:
        """The attributes required by each allowed value in the data model."""
        return self.inputs.lookup(
            model.get_value_requirements(self.terms), "data_model"
        )

    @cached_property
    def conditional_rules(self) -> DataFrame:
        """Rules per component ``label`` that map an ``attribute`` and ``allowed_value`` to a ``required`` attribute."""
        base = model.get_base_attributes(self.terms)
        unexpanded = self.settings.unexpanded_attributes
        return self.inputs.lookup(
            model.conditional_attributes(base, self.requirements, unexpanded),
            "data_model",
        )

    @cached_property
    def templates(self) -> DataFrame:
        """The attributes of every component that the data model allows."""
        templates = model.build_component_templates(
            self.terms, self.requirements, self.settings
        )
        return self.inputs.lookup(templates, "data_model")

    @cached_property
    def uploads(self) -> DataFrame:
        """All uploaded manifest versions, or only those uploaded before ``as_of`` if it is set."""
        uploads = (
            self.inputs["manifest_files"] if self.addresses is None else self.addresses
        )
        if self.settings.as_of is None:
            return uploads
        return uploads.filter(F.col("uploaded_at") < self.settings.as_of)

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate manifest files in each folder."""
        candidates = discovery.find_manifests(
            self.inputs["file_catalog"], self.settings
        )
        if self.settings.as_of is None:
            return candidates
        uploaded_ids = self.uploads.select("manifest_id").distinct()
        return candidates.join(uploaded_ids, "manifest_id", "left_semi")

    @cached_property
    def lanes(self) -> LanePartitioning:
        """The bucket and lane partitioning, sized from the manifest count and upload size."""
        manifest_count = self.candidates.count()
        parallelism = min(
            self._spark.sparkContext.defaultParallelism,
            manifest_count / _FEWEST_LANE_MANIFESTS,
        )
        # Use at least two lanes: Spark does not treat a single partition as partitioned by lane.
        num_lanes = max(
            2,
            parallelism,
            manifest_count / _MOST_LANE_MANIFESTS,
            self._upload_bytes() / _MOST_LANE_BYTES,
        )
        num_buckets = self.settings.buckets or buckets_for(manifest_count)
        return LanePartitioning(num_buckets, math.ceil(num_lanes / num_buckets))

    @cached_property
    def selected(self) -> DataFrame:
        """The selected manifest for each folder, across all projects."""
        return discovery.select_manifests(
            self.candidates, self.settings.selection_policy
        )

    @cached_property
    def chosen(self) -> DataFrame:
        """The selected manifests of approved centers, which are the ones a refresh reads."""
        return discovery.resolve_centers(self.selected, self.approved_projects)

    @cached_property
    def fetched(self) -> DataFrame:
        """The chosen manifests with the CSV text of their latest version."""
        return self.fetch(self.chosen)

    @cached_property
    def validated(self) -> DataFrame:
        """The chosen manifests, parsed and validated."""
        return (
            self.judge(self.fetched)
            if self._stored_manifests is None
            else self._stored_manifests
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The chosen manifests that passed validation and whose records are published."""
        return self.validated.filter("status = 'ok'")

    @cached_property
    def components(self) -> DataFrame:
        """The distinct components of the accepted manifests, in their submitted spelling."""
        return self.accepted.select("component").distinct()

    @cached_property
    def conformed(self) -> DataFrame:
        """The records of all accepted manifests, projected to the data model's columns."""
        return conform.conform_records(self.accepted)

    @cached_property
    def file_records(self) -> DataFrame:
        """The conformed rows of file-based components."""
        return self.conformed.filter(is_file_based(self.settings))

    def fetch(self, manifests: DataFrame) -> DataFrame:
        """Add each manifest's latest ``manifest_version`` and ``csv_text``, avoiding a shuffle of unneeded text.

        Files are downloaded eagerly and materialized, so each is fetched once however often the result is used.
        """
        if self.addresses is not None:
            latest_uploads = self.uploads.groupBy("manifest_id").agg(
                F.expr(
                    "max(struct(version_number AS manifest_version, uploaded_at, store, path)) AS file"
                )
            )
            files = manifests.join(latest_uploads, "manifest_id", "left").select(
                *manifests.columns, "file.*"
            )
            return materialize(read_texts(files).drop("store", "path"), WIDE_CODEC)
        uploads = self.uploads
        stored_bytes = self.inputs.stored_bytes("manifest_files")
        if stored_bytes is None or stored_bytes > UNFILTERED_TEXT_BYTES:
            uploads = discovery.prefilter_uploads(
                uploads, discovery.attach_versions(manifests, uploads)
            )
        return discovery.attach_latest_uploads(
            self._placed(manifests), self._placed(uploads)
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse the ``csv_text`` column of a DataFrame."""
        parsed = parsing.parse_manifests(files, self.settings.null_tokens)
        return parsing.guess_types(parsed) if self.settings.guess_types else parsed

    def judge(self, files: DataFrame) -> DataFrame:
        """Parse and validate the ``csv_text`` column of a batch or streaming DataFrame."""
        if self._in_lanes and not get_lane_columns(files):
            # Shuffle the text separately so all consumers have the same plan for it and reuse one exchange.
            contents = self._placed(
                files.withColumnRenamed("manifest_version", "version_number")
            )
            metadata = self._placed(
                files.drop("manifest_version", "uploaded_at", "csv_text")
            )
            files = discovery.attach_latest_uploads(metadata, contents)
        return validation.validate_manifests(
            self.parse(files), self.templates, self.settings
        )

    def with_attributes(self, rows: DataFrame) -> DataFrame:
        """Add the ``attributes`` of each row's component."""
        return model.attach_attributes(rows, self.templates, self.settings)

    def keyed_records(self, validated: DataFrame) -> DataFrame:
        """Prepare validated manifests for enrichment: conform records, add the release key and drop ``cell_names``."""
        return enrich.with_release_key(
            conform.conform_with_rejections(validated), self.settings
        ).drop("cell_names")

    def combine(self, validated: DataFrame) -> DataFrame:
        """Build the warehouse's combined rows from validated manifests."""
        return self.enrich(self.keyed_records(validated))

    def enrich(self, records: DataFrame) -> DataFrame:
        """Deduplicate conformed rows that have a release key, and add release labels and file metadata."""
        file_metadata = catalog.select_file_metadata(self.live_files)
        releases = self.inputs["released_entities"]
        is_small = self.inputs.is_small("released_entities")
        lanes = self.lanes if get_lane_columns(records) else None
        return enrich.enrich_rows(
            records, file_metadata, releases, self.settings, is_small, lanes
        )

    def dictionary(self, components: DataFrame) -> DataFrame:
        """Build the data dictionary for the tables of the given components."""
        descriptions = dictionary.get_attribute_descriptions(
            self.inputs["data_model"], self.inputs["extra_descriptions"]
        )
        return dictionary.describe_columns(
            dictionary.build_table_columns(
                self.with_attributes(components), self.settings
            ),
            self.inputs.lookup(descriptions, "data_model", "extra_descriptions"),
            self.settings,
        )

    def _upload_bytes(self) -> float:
        """Return the stored size of the uploads, estimated from the text length for a named table or DataFrame."""
        if self.addresses is not None:
            return 0
        stored_bytes = self.inputs.stored_bytes("manifest_files")
        if stored_bytes is not None:
            return stored_bytes
        return (
            self.uploads.selectExpr("nvl(sum(octet_length(csv_text)), 0)").first()[0]
            / _TEXT_COMPRESSION_RATIO
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return (
            self.lanes.assign(rows)
            if self._in_lanes and not get_lane_columns(rows)
            else rows
        )


def parsed_once(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> Source:
    """Parse and materialize the chosen manifests, and return a source that lets queries reuse the result.

    A query with different settings or a different input table misses the cache and parses them again.
    """
    validated = Consolidation(spark, source, settings).validated.drop(
        "csv_text", "base", "conditional"
    )
    return locate_tables(source) | {
        _validation_cache_key(source, settings): materialize(validated)
    }


def _validation_cache_key(source: Source, settings: Settings) -> str:
    tables = locate_tables(source)
    locations = map(
        tables.get,
        (
            "file_catalog",
            "projects",
            "centers",
            "manifest_files",
            ADDRESSES,
            "data_model",
        ),
    )
    return f"manifests of {[loc if isinstance(loc, str) else id(loc) for loc in locations]} judged under {settings}"
