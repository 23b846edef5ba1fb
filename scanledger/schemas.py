"""Schemas and status constants for the tables and files that the jobs read."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampNTZType()

# Catalog hierarchy levels, as used in responses and delete requests.
PATIENT, STUDY, SERIES = LEVELS = ("PATIENT", "STUDY", "SERIES")

# Values of series.download_status and series.validation. The catalog stores "pending" as a blank.
PENDING = "pending"
IN_PROGRESS = "in_progress"
COMPLETE = "complete"
FAILED = "failed"

# Transfer attempt outcomes: connection refused, connection dropped, ran to completion.
REFUSED = "refused"
DROPPED = "dropped"
FINISHED = "finished"


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of `bases` followed by `fields`, all nullable."""
    base_fields = [
        StructField(field.name, field.dataType) for base in bases for field in base
    ]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


PATIENTS_TABLE = struct(
    patient_id=STRING,
    patient_name=STRING,
    patient_sex=STRING,
    date_created=TIMESTAMP,
    date_modified=TIMESTAMP,
)

STUDIES_TABLE = struct(
    studyinstanceuid=STRING,
    studyid=STRING,
    patient_id=STRING,
    study_datetime=TIMESTAMP,
    accession_number=STRING,
    date_created=TIMESTAMP,
    date_modified=TIMESTAMP,
)

SERIES_TABLE = struct(
    series_id=LONG,
    studyid=STRING,
    seriesinstanceuid=STRING,
    series_datetime=TIMESTAMP,
    seriesnumber=INT,
    modality=STRING,
    institutionname=STRING,
    institutionaldepartmentname=STRING,
    seriesdescription=STRING,
    bodypartexamined=STRING,
    numberofimages=INT,
    download_status=STRING,
    studyinstanceuid=STRING,
    validation=STRING,
    comments_on_radiation_dose=STRING,
    convolution_kernel=STRING,
    protocol_name=STRING,
    slice_thickness=DOUBLE,
    number_of_slices=INT,
    spacing_between_slices=DOUBLE,
    kvp=DOUBLE,
    detector_configuration=STRING,
    aice=STRING,
    aidr_3d_estd=STRING,
    patient_comments=STRING,
    scan_options=STRING,
    vol=BINARY,
    date_created=TIMESTAMP,
    date_modified=TIMESTAMP,
)

COHORT_ALLOWLIST = struct(patient_id=STRING, reason=STRING)

DELETE_REQUESTS = struct(
    request_id=LONG, level=STRING, target_key=STRING, requested_at=TIMESTAMP
)

RESPONSES = struct(
    seq=LONG,
    run_id=LONG,
    level=STRING,
    query_key=STRING,
    status=INT,
    tags=MapType(STRING, STRING),
    received_at=TIMESTAMP,
)

TRANSFER_ATTEMPTS = struct(
    seq=LONG,
    seriesinstanceuid=STRING,
    worker=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    outcome=STRING,
    failed_responses=INT,
    images_received=INT,
)

STATUS_EVENTS = struct(seq=LONG, seriesinstanceuid=STRING, status=STRING, ts=TIMESTAMP)

FILE_INDEX = struct(
    path=STRING,
    is_dir=BOOLEAN,
    length=LONG,
    modified_at=TIMESTAMP,
    patient_id=STRING,
    seriesdescription=STRING,
    seriesinstanceuid=STRING,
    sopinstanceuid=STRING,
    instance_number=INT,
    number_of_frames=INT,
    error=STRING,
)

STORED_FILES = struct(FILE_INDEX, content=BINARY)

INBOX_FILES = struct(path=STRING, received_at=TIMESTAMP, content=BINARY)

PACKED_FILES = struct(path=STRING, modified_at=TIMESTAMP, content=BINARY)

ARCHIVE_FILES = struct(
    file_name=STRING, length=LONG, modified_at=TIMESTAMP, incomplete=BOOLEAN
)

GLOSSARY = struct(term=STRING, facet=STRING, meaning=STRING)

STAGED_STUDIES = struct(
    StudyID=STRING,
    PatientID=STRING,
    StudyDatetime=STRING,
    StudyInstanceUID=STRING,
    AccessionNumber=STRING,
)

STUDY_COUNTS = struct(StudyID=STRING, Count=LONG)

TABLES = {
    "patients": PATIENTS_TABLE,
    "studies": STUDIES_TABLE,
    "series": SERIES_TABLE,
    "cohort_allowlist": COHORT_ALLOWLIST,
    "delete_requests": DELETE_REQUESTS,
    "responses": RESPONSES,
    "transfer_attempts": TRANSFER_ATTEMPTS,
    "status_events": STATUS_EVENTS,
    "stored_files": STORED_FILES,
    "inbox_files": INBOX_FILES,
    "later_inbox_files": PACKED_FILES,
    "organized_files": PACKED_FILES,
    "archive_files": ARCHIVE_FILES,
}
