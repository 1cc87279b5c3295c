"""Detect licenses with ordered signature rules, which are listed in ``license_rules.txt``.

A single pass over each text finds the rules' keywords, and only rules with a keyword match are evaluated. Overlapping
detections are then resolved: "GNU General Public License, version 3" is ``gpl-3.0``, and not also plain ``gpl``.
No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from importlib.resources import files
from itertools import groupby
from re import _parser as syntax
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, coalesce, lit, sort_array

from tablewatch.llm.corpus import Columns, select_keyed_texts, map_texts
from tablewatch.llm.words import ALPHANUMERIC, Words

PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(?: version | ver | ?v ?| ?)",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    " <gap>": "(?: [^ ]++){0,20}?",
    " <clauses>": "(?: [^ ]++){0,120}?",
}


class LicenseRule(NamedTuple):
    """A license detection rule. ``pattern`` is matched against whole lowercase words joined by single spaces."""

    label: str
    pattern: str
    kind: str
    priority: int
    confidence: float


# Generic names of the four most common license families. More specific rules take priority over these.
BASE_RULES = (
    LicenseRule("gpl", "gnu general public license", "base", 1, 0.7),
    LicenseRule("apache", "apache license", "base", 1, 0.7),
    LicenseRule("cc-by", "cc by", "base", 1, 0.7),
    LicenseRule("mit", "mit license", "base", 1, 0.7),
)


def default_rules() -> list[LicenseRule]:
    """Return ``BASE_RULES`` followed by the rules bundled with the package."""
    rules = list(BASE_RULES)
    for line in (
        files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind, priority, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, pattern = line.split(maxsplit=1)
            for macro, expansion in PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(
                LicenseRule(label, pattern, kind, int(priority), float(confidence))
            )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id``, ``n_words``, all ``detections``, ``labels`` and ``score``.

    A detection has ``label``, ``kind``, ``confidence``, zero-based word offsets ``start`` and ``end``, and
    ``suppressed``. It is suppressed by an unsuppressed detection that contains it, or that overlaps it and has a higher
    priority; ties go to the earlier rule. ``labels`` and ``score`` use only unsuppressed detections. ``score`` is their
    highest confidence, or 0 if there are none.

    Null or empty text has no words and no detections. Duplicate rows and rows with null ids each produce an output row.
    Other columns are ignored, and empty input returns no rows.
    """
    matcher = RuleMatcher(default_rules() if rules is None else rules)

    def detect_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "detections": list(matcher.detect(words)),
        }

    detection_type = "struct<label string, kind string, confidence double, start long, end long, suppressed boolean>"
    schema = f"doc_id long, n_words long, detections array<{detection_type}>"
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return map_texts(
        select_keyed_texts(docs).select("doc_id", "text"), detect_batch, schema
    ).withColumns(
        {
            "labels": sort_array(array_distinct(unsuppressed["label"])),
            "score": coalesce(array_max(unsuppressed["confidence"]), lit(0.0)),
        }
    )


class RuleMatcher:
    """Match rules using a keyword prefilter. Texts and patterns are read bytewise, so offsets need no decoding."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = list(rules)
        self._patterns = [
            f" (?:{rule.pattern})(?= )".encode().decode("latin-1") for rule in rules
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, pattern in enumerate(self._patterns):
            for keyword in extract_keywords(syntax.parse(pattern)):
                rule_ids_by_keyword[keyword].append(rule_id)
        self._gated = dict(rule_ids_by_keyword)

    def detect(self, words: Words) -> Iterator[list[tuple]]:
        """Yield each text's detections, sorted by start offset."""
        batch_text = " " + words.data.tobytes().decode("latin-1")
        for first_word, n_words in zip(words.text_offsets, words.counts):
            offsets = words.byte_offsets[first_word : first_word + n_words + 1]
            text = batch_text[offsets[0] : offsets[-1] + 1]
            candidate_ids = (
                {i for _, rule_ids in self._prefilter.iter(text) for i in rule_ids}
                if self._gated
                else ()
            )
            matches = [
                (
                    self._rules[rule_id],
                    *np.searchsorted(offsets, offsets[0] + match.span()).tolist(),
                )
                for rule_id in sorted(candidate_ids)
                for match in re.finditer(self._patterns[rule_id], text)
            ]
            yield _resolve_overlaps(matches, n_words) if matches else []

    @cached_property
    def _prefilter(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for keyword, rule_ids in self._gated.items():
            automaton.add_word(keyword, rule_ids)
        automaton.make_automaton()
        return automaton


def extract_keywords(parsed_pattern: syntax.SubPattern) -> list[str]:
    """Return the longest literals such that every match of the parsed pattern contains at least one."""
    candidates = [[""]]
    for is_literal, run in groupby(
        parsed_pattern, lambda node: node[0] == syntax.LITERAL
    ):
        if is_literal:
            candidates.append(["".join(chr(code) for _, code in run)])
        else:
            alternations = (
                argument[1] for opcode, argument in run if opcode == syntax.BRANCH
            )
            candidates += (
                [keyword for branch in branches for keyword in extract_keywords(branch)]
                for branches in alternations
            )
    return max(candidates, key=lambda keywords: min(map(len, keywords)))


def _resolve_overlaps(
    matches: list[tuple[LicenseRule, int, int]], n_words: int
) -> list[tuple]:
    """Flag suppressed detections, giving precedence to higher-priority and then longer matches."""
    priority_at = np.full(n_words, -np.inf)
    end_at = np.zeros(n_words, np.int64)
    detections = []
    for rule, start, end in sorted(
        matches, key=lambda match: (-match[0].priority, match[1] - match[2])
    ):
        suppressed = bool(
            end_at[start] >= end or priority_at[start:end].max() > rule.priority
        )
        if not suppressed:
            priority_at[start:end], end_at[start:end] = rule.priority, np.maximum(
                end_at[start:end], end
            )
        detections.append(
            (rule.label, rule.kind, rule.confidence, start, end, suppressed)
        )
    return sorted(detections, key=lambda detection: detection[3])
