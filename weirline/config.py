"""Run configuration (`Settings`) and the word lists used to clean and filter rows (`CleaningRules`)."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import date, datetime

from pyspark.sql import DataFrame

from weirline import vocabulary
from weirline.functions.csv_text import LATIN_1, build_decoding_table

logger = logging.getLogger(__name__)

MODES = ("full", "electrochemistry", "contaminants")

# From this timestamp (inclusive), the API replaces the yearly exports as the source of record.
CUTOVER = datetime(2025, 10, 13)


@dataclass(frozen=True)
class CleaningRules:
    """Word lists for the cleaning rules. Entries are matched as literal text, not as patterns.

    `unit_labels` maps upper-case API unit names to short labels. `unitless_allowlist` holds the
    (test code, test name) pairs of unitless API tests that are accepted as quantitative.
    Either can also be a two-column DataFrame of any size, which is joined as a lookup table.

    `time_formats` are Spark datetime patterns, such as "d MMM yyyy", tried in order on timestamps that are neither
    ISO 8601 nor slash-separated dates. `fallback_encoding` is the single-byte encoding for files that aren't UTF-8.
    """

    water_types: Iterable[str] = vocabulary.WATER_TYPES
    denied_words: Iterable[str] = vocabulary.DENIED_WORDS
    non_quantitative_units: Iterable[str] = vocabulary.NON_QUANTITATIVE_UNITS
    administrative_fragments: Iterable[str] = vocabulary.ADMINISTRATIVE_FRAGMENTS
    electrochemistry_tests: Iterable[str] = vocabulary.ELECTROCHEMISTRY_TESTS
    unit_labels: Mapping[str, str] | Iterable[tuple[str, str]] | DataFrame = tuple(
        vocabulary.UNIT_LABELS.items()
    )
    unitless_allowlist: Iterable[tuple[str, str]] | DataFrame = ()
    time_formats: Sequence[str] = ()
    fallback_encoding: str = LATIN_1

    def __post_init__(self) -> None:
        build_decoding_table(self.fallback_encoding)
        object.__setattr__(self, "time_formats", tuple(self.time_formats))
        for field in fields(self):
            entries = getattr(self, field.name)
            if isinstance(entries, DataFrame) or field.name in (
                "time_formats",
                "fallback_encoding",
            ):
                continue
            entries = entries.items() if isinstance(entries, Mapping) else entries
            distinct_entries = {
                entry if isinstance(entry, str) else tuple(map(str, entry))
                for entry in entries
            }
            object.__setattr__(self, field.name, tuple(sorted(distinct_entries)))
        if denied_types := sorted(set(self.water_types) - set(self.accepted_materials)):
            logger.warning(
                "these listed water types contain a denied word, so their rows are dropped: %s",
                denied_types,
            )

    @property
    def accepted_materials(self) -> list[str]:
        """The water types that contain no denied word."""
        denied_words = [word.lower() for word in self.denied_words]
        return [
            name
            for name in self.water_types
            if not any(word in name.lower() for word in denied_words)
        ]


@dataclass(frozen=True)
class _BaseSettings:
    mode: str = "full"
    years: Iterable[int] = range(2000, 2027)
    min_test_count: int = 50

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", str(self.mode).strip().lower())
        object.__setattr__(
            self, "years", tuple(sorted({int(year) for year in self.years}))
        )
        if self.mode not in MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        if not self.years:
            raise ValueError("no year is requested; is the first year after the last?")
        if not 1 <= self.years[0] <= self.years[-1] <= 9999:
            raise ValueError("years must lie between 1 and 9999")

    def as_record(self) -> dict:
        """Return the settings as a JSON-serialisable dict to store with the outputs."""
        record = {
            name: str(value) if isinstance(value, date) else value
            for name, value in asdict(self).items()
        }
        return record | {"years": list(self.years)}


@dataclass(frozen=True)
class Settings(_BaseSettings):
    """Settings that determine which rows a release includes.

    `mode` selects the tests: "full" keeps those with at least `min_test_count` rows (all tests, if that is zero
    or less). `years` need not be contiguous. Legacy rows are used before `cutover`, and API rows at or after it.
    """

    cutover: datetime | date | str = CUTOVER

    def __post_init__(self) -> None:
        super().__post_init__()
        try:
            cutover = datetime.fromisoformat(str(self.cutover))
        except ValueError as error:
            raise ValueError(
                f"cutover must be an ISO date or time, not {self.cutover!r}"
            ) from error
        if cutover.tzinfo is not None:
            raise ValueError(
                "cutover must not carry a time zone, because sample times have none"
            )
        object.__setattr__(self, "cutover", cutover)


@dataclass(frozen=True)
class V1Settings(_BaseSettings):
    """Settings for the v1 job, where `years` selects the yearly input files and does not filter rows."""

    years: Iterable[int] = range(2000, 2026)
    flag_outliers: bool = True
