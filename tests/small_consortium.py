"""A synthetic consortium dataset, small enough to compute every query's expected result by hand."""

from tests.helpers import utc

MAY, NEW_YEAR, FIXED_AT, FEBRUARY = map(
    utc, ("2023-05-01", "2024-01-01", "2024-01-01T01:00", "2024-02-01")
)
CHECKSUM = "a" * 32

MODEL = {
    "Participant": ("Participant ID, Sex, Consent Group", None),
    "Diagnosis": ("Participant ID, Primary Diagnosis, Days to Diagnosis", None),
    "Biospecimen": ("Biospecimen ID, Parent ID, Storage Method", None),
    "Imaging Level 2": ("Data File ID, Parent Biospecimen ID, Filename", None),
    "Bulk WES Level 2": ("Data File ID", None),
    "Accessory Manifest": ("Accessory Entity ID", None),
    "Dose": ("A B, A-B", None),
    "Storage Method": (None, "Frozen,, Fixed , None"),
    "Fixed": ("Fixative", None),
    "Fixative": (None, "Formalin"),
    "Formalin": ("Buffer", None),
}
DRAFT_MODEL = MODEL | {
    "Biospecimen": ("Biospecimen ID, Parent ID, Freezer", None),
    "Diagnosis": (None, None),
}

PARTICIPANTS = """Component,Participant ID,Sex,Consent Group
Participant,P1,female,General
Participant,P2,NA, With drawn
participant,P1,male,General"""
DIAGNOSES = """Component,Participant ID,Primary Diagnosis,Days to Diagnosis
Diagnosis,P1,Melanoma,10
Diagnosis,P1,Glioma,9
,P9,Glioma,<5"""
SPECIMENS = """Component,Id,Biospecimen ID,Parent ID,Storage Method,Fixatve,Freezer
Biospecimen,b1,S1,P1,Fixed,Formalin,
Biospecimen,b2,S2,P2,frozen,,
Biospecimen,b3,S3,"S2, S3",None,,7"""
IMAGES = """Component,entityId,Data File ID,Parent Data File ID,Parent Biospecimen ID,Filename
ImagingLevel2,f1,F1,,S1,a.tif
ImagingLevel2,f2,F2,F1,,b.tif
ImagingLevel2,f2,F2,F1,,b.tif
ImagingLevel2,f3,,,S3,c.tif
ImagingLevel2,,F5,F0,,raw/e.tif"""
UPLOADS = [
    ("m1", 1, MAY, PARTICIPANTS),
    ("m2", 1, MAY, DIAGNOSES),
    ("m3", 1, MAY, "Component,Id,Biospecimen ID\nBiospecimen,b1,S1\nBiospecimen,b9,S9"),
    ("m3", 2, NEW_YEAR, 'Component\n"never closed'),
    ("m3", 4, FIXED_AT, SPECIMENS),
    ("m3", 4, FIXED_AT, SPECIMENS),
    ("m4", 1, MAY, IMAGES),
    (
        "m5",
        1,
        FEBRUARY,
        "Component,entityId,Data File ID\nBulkWESLevel2,f1,W1\n,f2,F2\nOther,gone,W3",
    ),
    (
        "m6",
        1,
        MAY,
        "Component,Accessory Entity ID\nAccessoryManifest,f3\nAccessoryManifest,f1",
    ),
    ("m7", 1, MAY, "Component\nDose"),
    ("m8", 1, MAY, "Component\nNope"),
    ("m10", 1, MAY, "Component,entityId\nImagingLevel2,f4"),
]
RELEASES = [
    ("f1", None, None),
    ("f2", "R1", None),
    ("f2", "R1", None),
    ("f2", "R2", "pkg"),
    ("f3", "R2", "pkg"),
    ("f4", "R1", None),
    ("f6", "R2", None),
    ("lost", None, None),
]


def make_entity(entity_id, name, project_id, parent, kind="file", **extra_fields):
    base_fields = {
        "entity_name": name,
        "entity_type": kind,
        "project_id": project_id,
        "parent_id": parent,
    }
    return {"entity_id": entity_id, **base_fields, **extra_fields}


def make_manifest(number, project_id, folder_number=None, modified_on=MAY):
    return make_entity(
        f"m{number}",
        "storage_manifest.csv",
        project_id,
        f"d{folder_number or number}",
        modified_on=modified_on,
    )


def make_file_metadata(size, key, checksum=CHECKSUM):
    return {
        "file_size": size,
        "file_md5": checksum,
        "handle_type": "S3File",
        "file_bucket": "b",
        "file_key": key,
    }


def make_change(change_id, kind, changed_at, entity, user=1, received=None):
    timestamps = {
        "changed_at": utc(changed_at),
        "received_at": utc(received or changed_at),
    }
    return entity | {
        "change_id": change_id,
        "change_type": kind,
        "changed_by": user,
        **timestamps,
    }


def small_consortium():
    first_file = make_entity(
        "f1",
        "a.tif",
        "p1",
        "d4",
        created_on=utc("2023-01-15"),
        modified_on=MAY,
        **make_file_metadata(10, "k1"),
    )
    second_file = make_entity(
        "f2", "b.tif", "p1", "d4", **make_file_metadata(10, "k2", CHECKSUM.upper())
    )
    second_file |= {
        "created_on": utc("2023-03-31T23:59"),
        "modified_on": utc("2023-06-01"),
    }
    catalog = [
        *(make_manifest(number, "p1") for number in (1, 2, 3, 4)),
        *(make_manifest(number, "p2") for number in (5, 6, 7, 8)),
        make_manifest(9, "p3"),
        make_manifest(10, "p2", 8, utc("2023-07-01")),
        first_file,
        second_file,
        make_entity("f3", "c.tif", "p1", "sub"),
        make_entity(
            "f4",
            "d.tif",
            "p2",
            "d8",
            file_size=5,
            handle_type="Cloud",
            created_on=utc("2023-06-01"),
        ),
        make_entity("f5", "e.tif", "p1", "d4", file_size=7),
        make_entity("f6", None, "ent91", "ring1", file_size=100),
        make_entity("d4", "images", "p1", "p1", "folder"),
        make_entity("sub", "raw", "p1", "d4", "folder"),
        make_entity("empty", None, "p2", "d4", "folder"),
        make_entity("ring1", "one", "ent91", "ring2", "folder"),
        make_entity("ring2", "two", "ent91", "ring1", "folder"),
    ]
    new_file = make_entity("f7", "g.tif", "p1", "d4", **make_file_metadata(3, "k7"))
    changes = [
        make_change(
            1, "create", "2025-01-02T06:59", new_file, received="2025-01-02T07:00"
        ),
        *[make_change(2, "update", "2025-01-02T07:29", first_file | {"file_size": 20})]
        * 2,
        make_change(3, "delete", "2025-01-02T08:00", make_manifest(8, "p2")),
        make_change(
            4, "update", "2023-06-01T00:00", second_file | {"file_size": 99}, user=None
        ),
    ]

    def make_rows(column_names, values):
        return [dict(zip(column_names.split(), row)) for row in values]

    def make_model_rows(model):
        indexed_rows = [
            (index, name, *definition, f"About {name}")
            for index, (name, definition) in enumerate(model.items())
        ]
        return make_rows(
            "model_row attribute_name depends_on valid_values description", indexed_rows
        )

    uploads = [(*upload, upload[2]) for upload in UPLOADS]
    return {
        "centers": make_rows(
            "center_name center_code",
            [("North", "c1"), ("South", "c2"), ("West", "c3")],
        ),
        "projects": make_rows(
            "project_id project_name",
            [("p1", "North"), ("p2", "South"), ("p3", "north")],
        ),
        "data_model": make_model_rows(MODEL),
        "data_model_draft": make_model_rows(DRAFT_MODEL),
        "extra_descriptions": make_rows(
            "attribute_name description",
            [("Id", "The record's id"), ("Fixative", "Unused")],
        ),
        "file_catalog": catalog,
        "catalog_changes": changes,
        "manifest_files": make_rows(
            "manifest_id version_number uploaded_at csv_text received_at", uploads
        ),
        "released_entities": make_rows("entity_id data_release cds_release", RELEASES),
    }
