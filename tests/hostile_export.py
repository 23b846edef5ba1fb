"""Generate a small synthetic export that consists mostly of edge cases.

Values are drawn from short lists to produce key collisions, timestamp ties and one hot key per key type.
Strings are deliberately malformed, and timestamps span a daylight saving time gap.
"""

import random
from datetime import datetime, timedelta

from scanledger.operators.records import ACQUISITION_TAGS
from tests import builders as b

PATIENT_IDS = [
    "0001-A",
    "0002-B",
    "0002-B/x",
    " 616-C",
    "-123-D",
    "",
    "PHANTOM",
    '0003-"q",',
    *[f"01{n:02}-P" for n in range(24)],
]
UNKNOWN_PATIENT_IDS = [
    "0009-NEW",
    "4999-NEW",
    "5000-X",
    "ABCD-12",
    "0042-",
    "00042-A",
    "12\t3-A",
    "+ 12-A",
    "LISTED",
    None,
]
DESCRIPTIONS = [
    "Scout",
    "Head CT",
    " Scout",
    "",
    None,
    "w/o",
    "../up",
    "/abs",
    "Cráneo",
    "Cráneo",
    'a,"b"\r\nc',
    "é" * 130,
]
STUDY_IDS = ["1", "007", "7", " 1", "NA", "", 'x,"y"\n', "9" * 70]
STATUSES = ["complete"] * 7 + [None, "", "in_progress", " "]
INTEGER_STRINGS = [
    "3",
    " 4 ",
    "+2",
    "-1",
    "0",
    "",
    "many",
    "2147483648",
    "1.0",
    "5\n",
    "٣",
    None,
]
DOUBLE_STRINGS = ["1.5", "5e-1", " 2 ", "0,5", "NaN", "1d", "100\\135", "", None]
DATES = ["20240310", "20240131", "20240230", "2024.01.31", "", None]
TIMES = ["023000", "10", "1015", "101530.5", "101530.1234567", "250000", "1", "", None]
MEASUREMENTS = [0.5, 1.0, 2.0, 5.0, 120.0, 0.0, None, float("nan"), float("inf")]
FILE_NAMES = [
    "IM1.dcm",
    "IM2.dcm",
    "IM1.DCM",
    ".hidden.dcm",
    "_x [1] 5%.dcm",
    "notes.txt",
]
START_TIME = datetime(2024, 3, 10, 1, 55)


def write_adversarial_export(output_dir, seed=0):
    return b.write_export(output_dir, **_ExportGenerator(seed).tables())


class _ExportGenerator(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.study_uids = ["", "8" * 70, *[f"1.2.{n}" for n in range(50)]]
        self.series_uids = [
            "nodot",
            "1.2.3",
            "9.2.3",
            "1.2.",
            *[f"1.2.3.4.5.6.{n % 7}.{n}" for n in range(110)],
        ]

    def tables(self):
        self.studies = [self.study(uid) for uid in self.study_uids[:-6]]
        self.series = [
            self.one_series(index, uid)
            for index, uid in enumerate(self.series_uids[:-8])
        ]
        self.complete_some_patients()
        stored_files = self.tree()
        return {
            "patients": [
                b.patient(
                    patient_id, patient_name=self.choice(DESCRIPTIONS), patient_sex="F"
                )
                for patient_id in PATIENT_IDS
            ],
            "studies": self.studies,
            "series": self.series,
            "cohort_allowlist": [{"patient_id": "PHANTOM", "reason": "phantom"}] * 2
            + [{"patient_id": "LISTED"}],
            "delete_requests": [
                self.delete_request(request_id) for request_id in range(24)
            ],
            "responses": self.log(self.response, 700),
            "transfer_attempts": self.log(self.attempt, 500),
            "status_events": self.log(self.event, 300),
            "stored_files": stored_files,
            "inbox_files": [self.inbox_file(index) for index in range(150)],
            "organized_files": self.organized(),
            "archive_files": self.archives(),
        }

    def hot(self, values):
        return values[0] if self.random() < 0.33 else self.choice(values)

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def moment(self):
        return START_TIME + timedelta(
            days=self.choice([0, 0, 0, 2, 112]),
            seconds=self.randrange(40) * self.choice([30, 100.5]),
        )

    def log(self, make_entry, size):
        entries = [make_entry(seq) for seq in range(size)]
        return self.sample(entries + entries[::5], size + len(entries[::5]))

    def study(self, uid):
        return b.study(
            uid,
            self.hot([*PATIENT_IDS, "PHANTOM", "PHANTOM", "0009-NEW", None]),
            studyid=self.mostly(uid, STUDY_IDS),
            study_datetime=self.mostly(self.moment(), [None, START_TIME]),
            accession_number=self.choice(["A1", "", None]),
        )

    def one_series(self, index, uid):
        parent_study = self.choice(self.studies)
        return b.series(
            3 * index,
            self.mostly(
                parent_study["studyinstanceuid"], [*self.study_uids[-8:], None]
            ),
            seriesinstanceuid=uid,
            studyid=self.mostly(parent_study["studyid"], [*STUDY_IDS, None, "unknown"]),
            series_datetime=self.mostly(self.moment(), [None, START_TIME]),
            modality=self.mostly("CT", ["MR", "", None, "C" * 17]),
            institutionname=self.mostly("North", ["north", "(none)", "", None]),
            seriesdescription=self.hot(DESCRIPTIONS),
            numberofimages=self.choice([1, 2, 3, 4, 9, 0, -1, None]),
            download_status=self.choice(STATUSES),
            validation=self.choice([None, None, "", "failed", "complete", "odd"]),
            comments_on_radiation_dose=self.choice(
                ["DLP=n/a DLP=2.5", "x\nTotalDLP=7.", "dlp=3", "DLP=1 DLP=9", None]
            ),
            convolution_kernel=self.choice(["K1", "K2", "K1\\K2", "", None]),
            protocol_name=self.choice(["Head", "", None]),
            slice_thickness=self.choice(MEASUREMENTS),
            kvp=self.choice(MEASUREMENTS),
            date_created=self.moment(),
        )

    def complete_some_patients(self):
        study_ids = {
            study["studyid"]
            for study in self.studies
            if study["patient_id"] in PATIENT_IDS[1:20]
        }
        for series in self.series:
            if series["studyid"] in study_ids:
                series["download_status"] = "complete"

    def delete_request(self, request_id):
        target_key = self.choice([*PATIENT_IDS, *self.study_uids[:30], None, " 0001-A"])
        level = self.choice(["PATIENT", "STUDY", "SERIES"])
        return {
            "request_id": request_id,
            "level": level,
            "target_key": target_key,
            "requested_at": START_TIME,
        }

    def response(self, seq):
        level = self.choice(["PATIENT", "STUDY", "SERIES", "SERIES", "SERIES", "IMAGE"])
        existing_study = self.choice(self.studies)
        tags = {
            "PatientID": self.choice(PATIENT_IDS[:12] + UNKNOWN_PATIENT_IDS),
            "PatientName": self.choice(DESCRIPTIONS),
            "StudyInstanceUID": self.mostly(
                existing_study["studyinstanceuid"], [*self.study_uids[-6:], None]
            ),
            "StudyID": self.choice([*STUDY_IDS, None]),
            "AccessionNumber": self.choice(["A1", " A2 ", "", None]),
            "SeriesInstanceUID": self.hot([*self.series_uids[60:], "", None]),
            "SeriesDescription": self.mostly("Scout", DESCRIPTIONS),
            "SeriesNumber": self.choice(INTEGER_STRINGS),
            "NumberOfSeriesRelatedInstances": self.mostly("3", INTEGER_STRINGS),
            ACQUISITION_TAGS["kvp"].key: self.choice(DOUBLE_STRINGS),
            ACQUISITION_TAGS["vol"].key: self.choice(["00ff", "abc", "zz", "", None]),
            **dict.fromkeys(["StudyDate", "SeriesDate"], self.choice(DATES)),
            **dict.fromkeys(["StudyTime", "SeriesTime"], self.choice(TIMES)),
        }
        parent_keys = {
            "STUDY": self.mostly(existing_study["patient_id"], UNKNOWN_PATIENT_IDS),
            "SERIES": self.choice([*self.study_uids, None]),
        }
        status = self.mostly(b.STATUS_MATCH, [0xFF01, 0, 0, 0, 0xA700])
        response_tags = {
            key: value for key, value in tags.items() if value is not None or seq % 2
        }
        entry = b.response(
            seq, level, parent_keys.get(level), status, self.randrange(3)
        )
        return entry | {
            "tags": response_tags if seq % 30 else None,
            "received_at": self.moment(),
        }

    def attempt(self, seq):
        started_at = self.moment()
        duration_seconds = self.choice(
            [-1, 0, 0.000001, 0.5, 30, 45, 60, 4000, 200_000, None]
        )
        uid = self.hot(self.series_uids)
        outcomes = (
            ["dropped"] * 4 + ["refused"]
            if uid == "nodot"
            else [
                "finished",
                "dropped",
                "refused",
                "refused",
                "odd",
            ]
        )
        return b.attempt(
            seq,
            uid,
            self.choice(outcomes),
            worker=self.choice(["w1", "w2", ""]),
            started_at=started_at,
            ended_at=(
                None
                if duration_seconds is None
                else started_at + timedelta(seconds=duration_seconds)
            ),
            failed_responses=self.choice([0, 0, 2, None]),
            images_received=self.choice([0, 3, None, 2**31 - 1]),
        )

    def event(self, seq):
        ts = START_TIME + timedelta(
            days=self.choice([-1, 0, 0, 5]),
            seconds=self.choice([0, 1500, 3000, 3000.5, 6001]),
        )
        return b.event(
            seq,
            self.hot(self.series_uids),
            self.choice(["in_progress", "complete"]),
            ts,
        )

    def tree(self):
        patient_by_study = {
            study["studyinstanceuid"]: study["patient_id"] for study in self.studies
        }
        entries = {}
        for index in range(400):
            series = self.hot(self.series)
            patient_id, description = (
                patient_by_study.get(series["studyinstanceuid"]),
                series["seriesdescription"],
            )
            segments = [
                part
                for part in f"{patient_id}/{description}".split("/")
                if part not in ("", "..") and len(part) < 99
            ]
            for depth in range(len(segments)):
                directory = "/".join(segments[: depth + 1])
                entries[directory] = b.stored(f"{directory}/", length=4096)
            path = "/".join([*segments, self.mostly(f"{index}.dcm", FILE_NAMES)])
            entries[path] = b.stored(
                path,
                length=self.randrange(10**8),
                modified_at=self.moment(),
                patient_id=self.mostly(patient_id, [None, "", "..", "0001-A"]),
                seriesdescription=self.mostly(description, DESCRIPTIONS),
                seriesinstanceuid=self.mostly(
                    series["seriesinstanceuid"],
                    [*self.series_uids[:4], "", None, "unknown"],
                ),
                sopinstanceuid=self.mostly(f"i{index}", ["i0", "i1", "", None]),
                instance_number=self.choice(
                    [None, 2**31 - 1, *range(8)] + [1, 2, 3] * 9
                ),
                number_of_frames=self.mostly(None, [0, 1, 1, 3]),
                error=self.mostly(None, [None, None, "cut", ""]),
                content=self.choice([b"a", b"bb", b"", None]),
            )
        extra_entries = [b.stored("top.dcm", length=1), b.stored("0001-A/empty.dcm/")]
        return [
            entry for index, entry in enumerate(entries.values()) if index % 29
        ] + extra_entries

    def inbox_file(self, index):
        transfer_syntax = self.choice(
            [b.EXPLICIT, b.EXPLICIT, b.IMPLICIT, b.IMPLICIT, b.EXPLICIT, b.BIG_ENDIAN]
        )
        nested_patient_id = b.encode_element(
            0x00100020, b"LO", b"DECOY", transfer_syntax != b.IMPLICIT
        )
        content = b.make_dicom_bytes(
            self.mostly("0001-A", [*PATIENT_IDS[:8], None, ".."]),
            self.hot(DESCRIPTIONS),
            self.hot([*self.series_uids, "", None]),
            self.mostly(f"i{index % 9}", ["", None, "a/b"]),
            self.choice(["2", " 3", "", "x", None, None]),
            transfer_syntax,
            extra=self.choice(
                [
                    b"",
                    b.encode_undefined_length_sequence(
                        0x00081140, nested_patient_id, transfer_syntax != b.IMPLICIT
                    ),
                ]
            ),
        )
        path = f"{self.choice(['in', '_re sent', '.hid/den'])}/{index}/{self.hot(FILE_NAMES)}"
        return b.make_received_record(
            path,
            content[: self.mostly(None, [0, 100, 165, -1])],
            START_TIME + timedelta(hours=index % 3),
        )

    def organized(self):
        paths = [
            f"0001-A/{description}___nodot/IM1.dcm"
            for description in ("Scout", "Head_CT", "No_Description")
        ]
        return [
            {"path": path, "modified_at": START_TIME, "content": b"a"} for path in paths
        ]

    def archives(self):
        suffixes = [
            "1.zip",
            "2.zip",
            "3.zip",
            "01.zip",
            "1.ZIP",
            "1.zip.tmp",
            "1234567890.zip",
            "1__seriesCount2.zip",
        ]
        names = sorted(
            {
                f"{self.hot([*PATIENT_IDS, 'unknown'])}__seriesCount{self.choice(suffixes)}"
                for _ in range(90)
            }
        )
        return [
            {
                "file_name": name,
                "length": 1,
                "modified_at": self.moment(),
                "incomplete": self.random() < 0.3,
            }
            for name in [*names, "readme.txt"]
        ]
