"""Detect personal data (PII) with validated regexes, then find more from the contexts of those matches.

Bootstrapping follows Snowball (Agichtein and Gravano, 2000). The words around known identifiers become candidate
patterns. A pattern is trusted if nearly all tokens that fill its slot across the corpus are known. The remaining slot
fillers then become known too, and generate further patterns.

A graph of all words and contexts would be larger than the corpus, so it starts with identifier-like tokens and only
adds plain words when they are found in trusted slots.
"""

import itertools
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.columns import AliasedTable, let
from weirline.scaling.execution import checkpoint_scope, materialise
from weirline.scaling.joins import (
    find_hot_keys,
    lookup_join,
    bloom_prefilter,
    salted_join,
)

DISCOVERED_KIND = "identifier"

_TOKEN_CHAR_CLASS = r"[\p{L}0-9_@]"
_TOKEN_REGEX = f"{_TOKEN_CHAR_CLASS}++(?:[./+-]++{_TOKEN_CHAR_CLASS}++)*+"

# A token is identifier-like if it has at least five characters, including a digit, an underscore or an at sign.
_IDENTIFIER_REGEX = (
    r"(?<![\p{L}0-9._@/+-])(?=[\p{L}./+-]*+[0-9_@])[\p{L}0-9._@/+-]{4,}[\p{L}0-9]"
)

_PATTERN_KEY = ["side", "phrase"]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, term: acc + term
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


class _PiiType(NamedTuple):
    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


# Lookbehinds and possessive quantifiers don't affect matches. They keep time linear and the stack shallow on long runs.
_PII_TYPES = (
    _PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _PiiType("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    _PiiType("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card_number),
    _PiiType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

# Type indices run through the built-in types, then candidates (seeds or identifier-like tokens), then plain words.
_CANDIDATE_TYPE_INDEX = len(_PII_TYPES)
_PLAIN_WORD_TYPE = _PiiType(DISCOVERED_KIND, _TOKEN_REGEX)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_REGEX), 0)


def _extract_matches(text: Column, type_index: int, regex: str) -> Column:
    """Return all matches for one PII type, valid or not, with the context `before` and `after` each."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            before, after = gaps[index], gaps[index + 1]
            if regex == _TOKEN_REGEX:
                contexts = (
                    [F.get(values, index + offset) for offset in offsets]
                    for offsets in ((-2, -1), (1, 2))
                )
                before, after = (F.concat_ws(" ", *context) for context in contexts)
            return F.struct(
                F.lit(type_index).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                before.alias("before"),
                after.alias("after"),
            )

        return F.transform(values, build_match)

    matches = F.regexp_extract_all(text, F.lit(regex), 0)
    return let(
        matches,
        lambda values: let(
            F.split(text, regex), lambda gaps: build_matches(values, gaps)
        ),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Return the unigram and bigram on each side of a slot, as structs of `side` and `phrase` hash."""

    def build_pattern(side: str, *words: Column) -> Column:
        is_complete = words[0].isNotNull() & words[-1].isNotNull()
        return F.when(
            is_complete,
            F.struct(F.lit(side).alias("side"), F.xxhash64(*words).alias("phrase")),
        )

    def build_left_patterns(words: Column) -> Column:
        outer, adjacent = (F.try_element_at(words, F.lit(index)) for index in (-2, -1))
        return F.array(
            build_pattern("before", adjacent), build_pattern("before", outer, adjacent)
        )

    def build_right_patterns(words: Column) -> Column:
        adjacent, outer = F.get(words, 0), F.get(words, 1)
        return F.array(
            build_pattern("after", adjacent), build_pattern("after", adjacent, outer)
        )

    return F.array_compact(
        F.concat(
            let(_words(before), build_left_patterns),
            let(_words(after), build_right_patterns),
        )
    )


def _extract_mentions(texts: DataFrame, pii_types: Sequence[_PiiType]) -> DataFrame:
    """Return valid matches with offsets and patterns, dropping matches of the last type that overlap another type."""
    type_index, value = F.col("kind"), F.col("value")
    raw_matches = F.concat(
        *(
            _extract_matches(F.col("text"), index, pii_type.pattern)
            for index, pii_type in enumerate(pii_types)
        )
    )
    is_valid = F.coalesce(
        *(
            F.when(type_index == index, pii_type.is_valid(value))
            for index, pii_type in enumerate(pii_types)
        )
    )
    content = F.struct(
        F.lower(value).alias("instance"),
        _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
    )
    matches = texts.select("doc", F.inline(raw_matches)).select(
        "doc",
        "kind",
        "index",
        "gap",
        F.length(value).alias("length"),
        F.when(is_valid, content).alias("content"),
    )
    # Deduplicate first, so that a window partition never holds more than one text's matches.
    matches = matches.groupBy(*matches.columns).agg(F.count("*").alias("copies"))
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc", "kind").orderBy("index")
    )
    spans = matches.withColumns({"start": end - F.col("length"), "end": end}).filter(
        F.isnotnull("content")
    )

    has_priority = type_index != len(pii_types) - 1
    doc_window = Window.partitionBy("doc")
    max_preceding_end = F.max(F.when(has_priority, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    min_following_start = F.min(F.when(has_priority, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_preceding_end > F.col("start")) | (min_following_start < F.col("end")),
        F.lit(False),
    )
    mentions = spans.withColumn("overlaps", overlaps).filter(
        has_priority | ~F.col("overlaps")
    )
    return mentions.select("doc", "kind", "start", "end", "copies", "content.*")


def _find_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the `doc` of each occurrence of `phrases` in any context. May include Bloom filter false positives."""

    def zip_with_next(words: Column) -> Column:
        return F.arrays_zip(words, F.slice(words, 2, F.size(words)))

    bigrams = texts.select(
        "doc", F.inline(let(_words(F.col("text")), zip_with_next))
    ).toDF("doc", "word", "next")
    bigram_hash = F.when(F.isnotnull("next"), F.xxhash64("word", "next"))
    ngrams = bigrams.select(
        "doc", F.explode(F.array(F.xxhash64("word"), bigram_hash)).alias("phrase")
    )
    return bloom_prefilter(ngrams, F.col("phrase"), phrases.select("phrase"))


def _with_occurrence_counts(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    return phrases.join(
        _find_phrase_occurrences(texts, phrases)
        .groupBy("phrase")
        .agg(F.count("*").alias("occurrences")),
        "phrase",
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, min_support: int, min_score: float
) -> DataFrame:
    """Return pattern-instance edges, pruning only patterns that could never become trusted from these mentions.

    `specificity` is the fraction of a pattern's occurrences whose slot contains one of the mentions.
    """
    edges = mentions.select("instance", "copies", F.inline("patterns"))
    edges = materialise(
        edges.groupBy(*_PATTERN_KEY, "instance").agg(F.sum("copies").alias("filled"))
    )
    pattern_stats = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("instances"), F.sum("filled").alias("filled")
    )
    supported_patterns = _with_occurrence_counts(
        materialise(pattern_stats.filter(F.col("instances") >= min_support)), texts
    )
    specificity = F.least(F.col("filled") / F.col("occurrences"), F.lit(1.0))
    candidate_patterns = supported_patterns.filter(specificity >= min_score).select(
        *_PATTERN_KEY, "instances", specificity.alias("specificity")
    )
    return materialise(
        lookup_join(edges.drop("filled"), candidate_patterns, _PATTERN_KEY, "inner")
    )


def _noisy_or_confidence() -> Column:
    return F.round(1 - F.product(1 - F.col("score")), 9).alias("confidence")


def _bootstrap_patterns(
    edges: DataFrame,
    seeds: DataFrame,
    min_support: int,
    min_score: float,
    max_iterations: int | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Alternately score patterns and instances, and return the known instances and the trusted patterns (or None)."""
    known_instances = seeds = materialise(seeds.withColumn("confidence", F.lit(1.0)))
    hot_instances = find_hot_keys(edges, ["instance"])
    hot_patterns = find_hot_keys(edges, _PATTERN_KEY)
    count = known_instances.count()
    trusted_patterns = None
    for _ in itertools.islice(
        itertools.count(), 0 if edges.isEmpty() else max_iterations
    ):
        edges_by_pattern = salted_join(
            edges, known_instances, ["instance"], "inner", hot_instances
        ).groupBy(*_PATTERN_KEY)
        # Smooth with a pseudocount of one unknown instance to avoid overconfidence in low-support patterns.
        score = F.round(
            F.sum(
                F.col("confidence") * F.col("specificity") / (F.col("instances") + 1)
            ),
            9,
        )
        scored = edges_by_pattern.agg(
            score.alias("score"), F.count("*").alias("support")
        )
        trusted_patterns = scored.filter(
            (F.col("support") >= min_support) & (F.col("score") >= min_score)
        )
        trusted_edges = salted_join(
            edges, trusted_patterns, _PATTERN_KEY, "inner", hot_patterns
        )
        extracted_instances = trusted_edges.groupBy("instance").agg(
            _noisy_or_confidence()
        )
        known_instances = materialise(
            seeds.union(extracted_instances.join(seeds, "instance", "anti"))
        )
        previous_count = count
        if (count := known_instances.count()) == previous_count:
            break
    return known_instances, (
        None
        if trusted_patterns is None or trusted_patterns.isEmpty()
        else materialise(trusted_patterns)
    )


def _extract_plain_words(
    texts: DataFrame, pii_types: Sequence[_PiiType], phrases: DataFrame
) -> DataFrame:
    """Return mentions of tokens that match none of `pii_types`, from texts that contain any of `phrases`."""
    matching_texts = lookup_join(
        texts,
        _find_phrase_occurrences(texts, phrases).select("doc").distinct(),
        ["doc"],
        "semi",
    )
    return _extract_mentions(matching_texts, [*pii_types, _PLAIN_WORD_TYPE]).filter(
        F.col("kind") == len(pii_types)
    )


def _match_trusted_patterns(words: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    mention_columns = "doc", "kind", "start", "end", "copies", "instance"
    matched = lookup_join(
        words.select(*mention_columns, F.inline("patterns")),
        trusted_patterns,
        _PATTERN_KEY,
        "inner",
    )
    return materialise(matched.groupBy(*mention_columns).agg(_noisy_or_confidence()))


def _filter_distinctive_words(
    slot_fillers: DataFrame, texts: DataFrame, min_slot_fraction: float
) -> DataFrame:
    """Return the words with at least `min_slot_fraction` of their occurrences in trusted slots."""
    words = slot_fillers.groupBy(
        "instance", F.xxhash64("instance").alias("phrase")
    ).agg(F.sum("copies").alias("filled"))
    is_distinctive = F.col("filled") >= F.col("occurrences") * min_slot_fraction
    return (
        _with_occurrence_counts(words, texts)
        .filter(is_distinctive)
        .select("instance", "phrase")
    )


def _collect_document_spans(detections: DataFrame) -> DataFrame:
    def with_type_name(span: Column) -> Column:
        type_name = F.coalesce(
            F.get(F.lit([pii_type.name for pii_type in _PII_TYPES]), span["kind"]),
            F.lit(DISCOVERED_KIND),
        )
        return F.struct(
            type_name.alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "confidence")),
        )

    spans = detections.groupBy("doc", "start", "kind", "end").agg(
        F.max("confidence").alias("confidence")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind", "end", "confidence"))
    )
    return spans.groupBy("doc").agg(
        F.transform(sorted_spans, with_type_name).alias("spans")
    )


def find_personal_data(
    docs: DataFrame,
    seeds: Sequence[str] = (),
    min_support: int = 3,
    min_score: float = 0.6,
    max_iterations: int | None = None,
    min_slot_fraction: float = 0.25,
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `confidence` of each PII match, sorted by start.

    Offsets are zero-based code point indices, and `end` is exclusive. The types `email`, `ip`, `card` and `phone` use
    leftmost matching with no overlap within a type, and are then validated. These matches and any extra `seeds`
    bootstrap the `identifier` type: any token in the slot of a pattern with at least `min_support` known instances and
    a score of at least `min_score`. A pattern is the nearest one or two tokens on one side, at any distance.
    Bootstrapping stops when an iteration finds nothing new. Set `max_iterations` to stop earlier and limit drift.

    Seeds and known tokens are flagged wherever they occur, ignoring case, unless they overlap a span of another type.
    A token that isn't identifier-like is also flagged in a trusted slot, but only becomes known if at least
    `min_slot_fraction` of its occurrences are in such slots. This keeps common words from being flagged everywhere.

    Null and empty texts have no spans, and duplicate rows get identical spans. Long texts are searched in full.
    """
    table, seeds = AliasedTable(docs), sorted(
        {seed.lower() for seed in seeds if seed}, key=len, reverse=True
    )
    rows = table.rows.withColumn("doc", table.key)
    texts = rows.select("doc", table.text.alias("text"))
    seed_regexes = (
        [
            f"(?<!{_TOKEN_CHAR_CLASS})(?iu:{'|'.join(map(re.escape, seeds))})(?![./+-]*+{_TOKEN_CHAR_CLASS})"
        ]
        if seeds
        else []
    )
    pii_types = [
        *_PII_TYPES,
        _PiiType(DISCOVERED_KIND, "|".join([*seed_regexes, _IDENTIFIER_REGEX])),
    ]
    with checkpoint_scope(docs.sparkSession) as retain:
        mentions = materialise(
            _extract_mentions(
                texts.filter(F.col("text").rlike("|".join([*seed_regexes, "[0-9_@]"]))),
                pii_types,
            )
        )
        is_seed = (F.col("kind") < _CANDIDATE_TYPE_INDEX) | F.col("instance").isin(
            seeds
        )
        seed_instances = mentions.filter(is_seed).select("instance").distinct()
        while True:
            edges = _build_pattern_graph(texts, mentions, min_support, min_score)
            known_instances, trusted_patterns = _bootstrap_patterns(
                edges, seed_instances, min_support, min_score, max_iterations
            )
            detections = salted_join(
                mentions.drop("patterns"), known_instances, ["instance"], "inner"
            )
            slot_fillers = (
                None
                if trusted_patterns is None
                else _match_trusted_patterns(
                    _extract_plain_words(texts, pii_types, trusted_patterns),
                    trusted_patterns,
                )
            )
            if slot_fillers is None or slot_fillers.isEmpty():
                break
            detections = detections.unionByName(slot_fillers)
            existing_instances = mentions.select("instance").distinct()
            new_instances = materialise(
                _filter_distinctive_words(slot_fillers, texts, min_slot_fraction).join(
                    existing_instances, "instance", "anti"
                )
            )
            if new_instances.isEmpty():
                break
            new_mentions = lookup_join(
                _extract_plain_words(texts, pii_types, new_instances),
                new_instances,
                ["instance"],
                "semi",
            )
            mentions = mentions.unionByName(materialise(new_mentions))
        spans = retain(_collect_document_spans(detections))
    return table.restore(
        lookup_join(rows, spans, ["doc"]), spans=F.coalesce("spans", F.array())
    )
