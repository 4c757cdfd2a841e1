"""Small input tables with many data quality issues. All names and texts are synthetic.

IDs and timestamps are drawn from small pools, so that ties, duplicates, conflicts and cycles are common.
"""

import random
from datetime import timedelta

from tests.helpers import utc

EDGE_CASE_TEXTS = [
    "plain",
    " padded ",
    "007",
    "-12",
    "+3.50",
    "TRUE",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    '\\"',
    "#hash",
    "tab\t",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "🧪",
    "\N{REPLACEMENT CHARACTER}",
    "\N{BYTE ORDER MARK}x",
    " ",
    "Na",
    " NA",
    "12\n",
    "${env:HOME}",
    "'--",
]
MISSING_TEXTS = ["", "", "NA", "None", "null", "#N/A N/A"]

MODEL = [
    (
        "Participant",
        "Component, Participant ID, Sex, Vital Status, Consent Group",
        None,
    ),
    (
        "Diagnosis",
        "Component, Participant ID, Primary Diagnosis, Organ Site, Days to Diagnosis",
        None,
    ),
    (
        "Clinic Visit",
        "Component,Participant ID,  Days to Visit, Disease Status ,",
        None,
    ),
    (
        "Biospecimen",
        "Component, Biospecimen ID, Parent ID, Storage Method, Tumor Cells (%), Comments",
        None,
    ),
    (
        "Imaging Level 2",
        "Component, Filename, File Format, Data File ID, Parent Biospecimen ID, Assay Type, Channel Count, Comments",
        None,
    ),
    (
        "Bulk RNA-seq Level 2",
        "Component, Filename, File Format, Data File ID, Parent Data File ID, Total Reads",
        None,
    ),
    (
        "Bulk WES Level 2",
        "Filename, Filename, Data File ID, Parent Data File ID, Passed QC",
        None,
    ),
    (
        "Other Assay",
        "Data File ID, Parent Data File ID, Center, it's `odd`.${x}, \tTabbed, 96-Well, file format",
        None,
    ),
    ("Accessory Manifest", "Component, Accessory Entity ID, Data Type, Comments", None),
    ("Dose Sheet", "Component, Participant ID, Dose (mg), Dose [mg], ID", None),
    ("Échantillon", "Comments", None),
    ("Bare", "", None),
    ("Retired Sheet", None, None),
    ("RetiredSheet", "Component", None),
    ("File Format", None, "bam, OME TIFF,,csv, bam, Bam"),
    ("BAM", "Genome Build, Genome Build", None),
    ("OMETIFF", "Pixel Size (µm), Filename", None),
    ("Genome Build", None, "B1, Custom"),
    ("Custom", "Build Source", None),
    ("Build Source", None, "Derived"),
    ("Derived", "Patch Set, Genome Build, Parent Data File ID", None),
    ("Assay Type", None, "Biospecimen, Stain"),
    ("Data Type", None, "Biospecimen"),
    ("Storage Method", None, "Frozen, Fresh, None"),
    ("Frozen", "Temperature (°C), Id", None),
    ("Sex", None, "Female, Male"),
    ("Passed QC", None, " , "),
    ("Filename", None, None),
    ("Storage Method", None, "Dried"),
    ("biospecimen", "Never Used", None),
]

_COMPONENT_HEADERS = {
    name.replace(" ", ""): [item.strip(" ") for item in depends_on.split(",")]
    for name, depends_on, _ in MODEL[:12]
}
_UNEXPECTED_HEADERS = [
    "",
    "Notes",
    "file name",
    "Filenames",
    "Coments",
    "genome_bild",
    "UUID",
    "Center",
    "Id",
    "Genome Build",
    "Temperature (°C)",
    "Parent Data File ID",
    "Parent Biospecimen ID",
    "備考",
    "a,b",
    "Shelf Life",
]
_PROJECTS = ["p1"] * 8 + ["p2"] * 5 + ["p3", "p4", "p5", "ent91", "unknown", None]
_FILES = [f"ent{n}" for n in range(960, 1020)]


def generate_edge_case_tables(seed):
    """Generate rows for every input table. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    catalog = _make_folders() + [
        _random_entity(rng, file_id, rng.choice(_file_names())) for file_id in _FILES
    ]
    manifests = [f"man{n}" for n in range(860, 1140)]
    manifest_names = ["storage_manifest.csv"] * 12 + [
        "old_storage_manifest_2.txt",
        "Storage_Manifest.csv",
    ]
    catalog += [
        _random_entity(rng, name, rng.choice(manifest_names))
        | {"parent_id": rng.choice([f"dir{n}"] * 5 + [f"dir{n % 6}"])}
        for n, name in enumerate(manifests)
    ]
    descriptions = [None, "", "Described.", "🧪" * 1030]
    model = [
        {
            "model_row": row,
            "attribute_name": name,
            "depends_on": depends_on,
            "valid_values": valid_values,
        }
        | {"description": rng.choice(descriptions)}
        for row, (name, depends_on, valid_values) in enumerate(MODEL)
    ]
    draft_overrides = {
        "Biospecimen": "Component, Biospecimen ID, Shelf Life, comments",
        "Dose Sheet": "Dose (mg)",
    }
    draft = [
        row
        | {"depends_on": draft_overrides.get(row["attribute_name"], row["depends_on"])}
        for row in model
        if row["attribute_name"] != "Bulk WES Level 2"
    ]
    projects = {
        "p1": "North Lab",
        "p2": "Süd, Unit",
        "p3": "north lab",
        "p4": None,
        "p5": "North Lab",
    }
    releases = [
        {
            "entity_id": rng.choice(
                _FILES[:40] + [None] * 4 + ["dir1", "ent1 ", "nowhere"]
            ),
            "data_release": rng.choice(["R1", "R10", "R2", "R2", None]),
            "cds_release": rng.choice(
                [None, None, "pkg-a", "PKG-A", "pkg/../b", "", "007", "pké"]
            ),
        }
        for _ in range(90)
    ]
    tables = {
        "file_catalog": catalog,
        "manifest_files": _with_duplicates(
            rng, [upload for name in manifests for upload in _random_uploads(rng, name)]
        ),
        "catalog_changes": _with_duplicates(
            rng, [_random_change(rng, change_id, catalog) for change_id in range(400)]
        ),
        "released_entities": _with_duplicates(rng, releases),
        "projects": [
            {"project_id": project_id, "project_name": name}
            for project_id, name in projects.items()
        ]
        + [{"project_id": "ent91", "project_name": "North Lab"}],
        "centers": [
            {"center_name": name, "center_code": code}
            for name, code in {
                "North Lab": "c1",
                "Süd, Unit": "../s ü+d",
                "Idle": "c3",
            }.items()
        ],
        "data_model": model,
        "data_model_draft": draft,
        "extra_descriptions": [
            {"attribute_name": name, "description": rng.choice(descriptions)}
            for name in (
                "entityId",
                "Id",
                "md5",
                "Center",
                "Storage Method",
                "File Format",
                "Filename",
                "sex",
            )
        ],
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}


def _file_names():
    return [
        "a.bam",
        "a.bam",
        "b.BAM",
        "c.ome.tif",
        "no_extension",
        "dot.",
        "",
        None,
        *EDGE_CASE_TEXTS[:12],
    ]


def _make_folders():
    parents = {f"dir{n}": f"dir{n + 1}" for n in range(70)}
    parents |= {
        "dir70": "p1",
        "dir3": "loop",
        "dir4": "ring0",
        "dir5": None,
        "loop": "loop",
        "boxed": _FILES[0],
    }
    parents |= {f"ring{n}": f"ring{(n + 1) % 5}" for n in range(5)}
    return [
        {
            "entity_id": name,
            "entity_type": "folder",
            "project_id": "p1",
            "parent_id": parent,
        }
        | {"entity_name": None if name.endswith("7") else name}
        for name, parent in parents.items()
    ]


def _random_timestamp(rng):
    timestamps = [
        "2022-01-31T23:59:59",
        "2022-02-01",
        "2023-06-15T12:00:00.5",
        "2024-01-01",
        "2024-08-01",
    ]
    return utc(rng.choice(timestamps))


def _random_entity(rng, entity_id, name):
    return {
        "entity_id": entity_id,
        "entity_name": name,
        "entity_type": rng.choice(["file"] * 25 + ["File", "link", None]),
        "project_id": rng.choice(_PROJECTS),
        "parent_id": rng.choice(
            [f"dir{n}" for n in range(10)] + ["ring2", "boxed", "nowhere", None]
        ),
        "created_on": rng.choice([_random_timestamp(rng)] * 6 + [None]),
        "modified_on": rng.choice([_random_timestamp(rng)] * 6 + [None]),
        "modified_by": rng.choice([1, 2, None]),
        "version_number": rng.choice([1, 2, None]),
        "file_size": rng.choice([None, 0, -1, 5, 5, 5, 2**40]),
        "file_md5": rng.choice(
            [None, "", "ab" * 16, "AB" * 16, "cd" * 16, "cd" * 16 + "\n"]
        ),
        "handle_type": rng.choice(
            ["S3Handle", "S3Handle", "s3handle", "Cloud", "", None]
        ),
        "file_bucket": rng.choice(["one", "one", "One", "", None]),
        "file_key": rng.choice([None, *EDGE_CASE_TEXTS]),
    }


def _random_uploads(rng, manifest_id):
    component = rng.choice([*_COMPONENT_HEADERS, *list(_COMPONENT_HEADERS)[:9]])
    header = list(
        dict.fromkeys(
            ["Component", "entityId", "Id", "Uuid", *_COMPONENT_HEADERS[component]]
        )
    )
    header = [name for name in header if rng.random() < 0.93] + rng.sample(
        _UNEXPECTED_HEADERS, 3
    )
    component_value = rng.choice(
        [component] * 20 + [component.lower(), f"{component} ", "RetiredSheet", "NA"]
    )
    records = []
    for version in sorted(
        rng.sample(
            [1, 2, 3, 1023, 1024, 5000, 2**40], rng.choice([0, 1, 1, 1, 1, 2, 3, 5])
        )
    ):
        records = [record for record in records if rng.random() < 0.8]
        records += [
            {name: _random_cell(rng, name, component_value) for name in header}
            for _ in range(rng.randint(1, 5))
        ]
        records += rng.sample(records, rng.randint(0, 1))
        uploaded_at = _random_timestamp(rng)
        yield {
            "manifest_id": manifest_id,
            "version_number": version,
            "uploaded_at": uploaded_at,
            "received_at": uploaded_at + timedelta(days=rng.randint(0, 900)),
            "uploaded_by": rng.choice([1, None]),
            "csv_text": _render_csv(rng, rng.sample(header, len(header)), records),
        }


def _random_cell(rng, column, component):
    def make_ids(prefix, count):
        return [f"{prefix}{n}" for n in range(count)] + ["both"]

    def random_id_list(pool):
        return rng.choice([",", ", ", " ,,"]).join(
            rng.choices(pool + ["ghost"], k=rng.choice([1, 1, 1, 2]))
        )

    if column == "Component":
        return rng.choice([component] * 25 + [component.upper(), "Diagnosis", ""])
    if rng.random() < 0.15:
        return rng.choice(MISSING_TEXTS)
    days = ["5", "-5", "005", "0", "12", "+7", "1234567890", "7\n"]
    choices = {
        "entityId": [_FILES[0], _FILES[-1]] * 30
        + _FILES
        + ["dir1", "nowhere", f"{_FILES[0]} "],
        "Accessory Entity ID": _FILES[:45] + ["dir1"],
        "Id": make_ids("id", 40),
        "Uuid": make_ids("id", 40),
        "Participant ID": make_ids("P", 8) + ["P1, P2"],
        "Biospecimen ID": make_ids("B", 14),
        "Data File ID": make_ids("F", 150),
        "Parent ID": [random_id_list(make_ids("B", 14) + make_ids("P", 8))],
        "Parent Biospecimen ID": [random_id_list(make_ids("B", 14))],
        "Parent Data File ID": [random_id_list(make_ids("F", 150)), ""],
        "Filename": [f"run/{name}" for name in _file_names()[:7]] + ["a.bam"],
        "File Format": ["bam", "Bam", "BAM", "OME TIFF", "ometiff", "csv", "bma"],
        "Genome Build": ["B1", "Custom", "b 1"],
        "Assay Type": ["Biospecimen", "Stain", "stain"],
        "Storage Method": ["Frozen", "Fresh", "None", "Dried"],
        "Sex": ["Female", "Male", "male "],
        "Consent Group": ["General"] * 6 + ["Withdrawn", "withdrawn "],
        "Primary Diagnosis": ["Mass", "Cyst"],
        "Organ Site": ["Lung", "lung"],
        "Days to Diagnosis": days,
        "Days to Visit": days,
    }
    return rng.choice(choices.get(column, EDGE_CASE_TEXTS))


def _render_csv(rng, header, records):
    always_quote = rng.random() < 0.2

    def format_row(fields):
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if always_quote or set(text) & set(',"\r\n')
                else text
            )
            for text in fields
        )

    lines = [format_row(header)]
    for record in records:
        lines.append(
            format_row(
                [record[name] for name in header][: rng.choice([None] * 12 + [3])]
            )
        )
        lines += rng.choice([[]] * 12 + [[""], ["," * (len(header) - 1)], ['""']])
    lines = rng.choice(
        [lines] * 40 + [[], lines[:1], [*lines, 'x,"open'], [*lines, "," * len(header)]]
    )
    line_end = rng.choice(["\n", "\r\n"])
    prefix = rng.choice(["", "", "", "\N{BYTE ORDER MARK}", line_end])
    return prefix + line_end.join(lines) + rng.choice([line_end, ""])


def _random_change(rng, change_id, catalog):
    """Generate a change event near a New York DST transition or at a timestamp used in the snapshot."""
    base = utc(rng.choice(["2025-03-09T05:00", "2025-11-02T04:00"]))
    offset = timedelta(
        days=rng.randint(-1, 1),
        minutes=30 * rng.randint(0, 14),
        microseconds=rng.choice([0, 0, 1]),
    )
    changed_at = rng.choice([base + offset] * 6 + [_random_timestamp(rng)])
    entity_id = rng.choice(
        [rng.choice(catalog)["entity_id"], f"new{rng.randint(0, 30)}"]
    )
    return _random_entity(
        rng, entity_id, rng.choice(["storage_manifest.csv", "a.bam", "b.bam", None])
    ) | {
        "change_id": change_id,
        "change_type": rng.choice(["create", "create", "update", "delete", "Delete"]),
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=rng.choice([0, 1, 30, 9000])),
        "changed_by": rng.choice([1, 2, 3, 4, 5, None]),
    }


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 8)
