"""Pure-Python reference implementation of the file validation rules, using the standard library's CSV reader."""

import csv
import hashlib
import io
import re
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

import pyarrow.parquet as pq

from weirline.sources.layouts import API_LAYOUT, LAYOUTS, LEGACY_LAYOUT


def read_time(text: str | None) -> datetime | None:
    text = re.sub(r"(?<=^.{10})T", " ", (text or "").strip())
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y"):
        for time_format in (" %H:%M:%S", "", " %H:%M", " %H:%M:%S.%f"):
            try:
                return datetime.strptime(text, date_format + time_format)
            except ValueError:
                continue
    return None


@dataclass
class ReferenceCsvFile:
    file_id: int
    archive_id: int
    folder: str
    file_name: str
    file_bytes: bytes

    @property
    def layout(self):
        """The file's expected layout, or None if it is not a source file."""
        return next(
            (
                layout
                for layout in LAYOUTS
                if layout.folder == self.folder and self.file_name.endswith(".csv")
            ),
            None,
        )

    @property
    def fingerprint(self) -> tuple:
        is_utf8 = self.file_bytes.decode(errors="ignore").encode() == self.file_bytes
        return (
            len(self.file_bytes),
            hashlib.sha256(self.file_bytes).hexdigest(),
            "utf-8-sig" if is_utf8 else "latin-1",
        )

    @cached_property
    def lines(self) -> list[list[str]]:
        text = self.file_bytes.decode(self.fingerprint[2])
        return [line for line in csv.reader(io.StringIO(text, newline="")) if line]

    def column(self, header: str | None) -> list[str | None]:
        index = (
            self.lines[0].index(header)
            if self.lines and header in self.lines[0]
            else None
        )
        return [
            line[index] or None if index is not None and index < len(line) else None
            for line in self.lines[1:]
        ]

    @cached_property
    def verdict(self) -> tuple[str, str | None]:
        if not self.lines:
            return "no_header", None
        headers = self.lines[0]
        if duplicates := sorted(
            {header for header in headers if headers.count(header) > 1}
        ):
            return "duplicate_columns", ";".join(duplicates)
        full_matches = [
            layout
            for layout in LAYOUTS
            if set(layout.required.values()) <= set(headers)
        ]
        if full_matches:
            return (
                "hybrid"
                if len(full_matches) == 2
                else "ok" if full_matches == [self.layout] else "wrong_folder"
            ), None
        distinguishing_headers = set(headers) - {"result", "determinand.notation"}
        partial_matches = [
            layout
            for layout in LAYOUTS
            if distinguishing_headers & set(layout.required.values())
        ]
        if len(partial_matches) != 1:
            return "unknown", None
        return f"incomplete_{partial_matches[0].source_format}", ";".join(
            sorted(set(partial_matches[0].required.values()) - set(headers))
        )

    @cached_property
    def times(self) -> list[datetime]:
        raw_timestamps = (
            self.column(self.layout.headers["sample_time"])
            if self.verdict[0] == "ok"
            else []
        )
        return sorted(filter(None, map(read_time, raw_timestamps)))

    @property
    def profile(self) -> tuple:
        years = ";".join(dict.fromkeys(str(time.year) for time in self.times))
        return (
            len(self.lines[1:]),
            min(self.times, default=None),
            max(self.times, default=None),
            years,
        )

    @property
    def fault(self) -> str | None:
        if self.verdict[0] != "ok":
            return self.verdict[0]
        return "no_parseable_dates" if self.lines[1:] and not self.times else None


def load_raw_files(data_dir: str) -> list[ReferenceCsvFile]:
    return [
        ReferenceCsvFile(**row)
        for row in pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
    ]


def build_expected_manifest(
    files: list[ReferenceCsvFile], archive_id: int
) -> list[tuple[ReferenceCsvFile | None, tuple]]:
    """Build an archive's expected manifest for 2023 to 2026 as (file, manifest row) pairs."""
    archive_files = {
        (file.layout, file.file_name): file
        for file in files
        if file.archive_id == archive_id
    }
    expected_files = [(LEGACY_LAYOUT, f"{year}.csv") for year in (2023, 2024, 2025)]
    expected_files += [
        (API_LAYOUT, name)
        for name in sorted(
            name for layout, name in archive_files if layout is API_LAYOUT
        )
    ]
    entries, first_name_by_content = [], {}
    for layout, name in expected_files:
        file, key = archive_files.get((layout, name)), (
            archive_id,
            layout.source_format,
            name,
        )
        if file is None:
            entries.append(
                (None, (*key, *[None] * 6, "", "missing", False, False, None, None))
            )
            continue
        first_year = min(
            (time.year for time in file.times if 2023 <= time.year <= 2026),
            default=None,
        )
        reason = file.fault or (
            "no_requested_years"
            if layout is LEGACY_LAYOUT and not first_year
            else "accepted"
        )
        accepted = reason == "accepted"
        original_name = (
            first_name_by_content.setdefault(file.file_bytes, name)
            if accepted
            else name
        )
        status_fields = (
            reason,
            accepted,
            accepted and bool(first_year),
            first_year,
            original_name if original_name != name else None,
        )
        entries.append((file, (*key, *file.fingerprint, *file.profile, *status_fields)))
    return entries
