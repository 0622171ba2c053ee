"""Detect the licenses that documents declare in notices and SPDX identifier tags.

An Aho-Corasick automaton matches all phrases in a single pass over a text's words. A word is a run
of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so punctuation, line
breaks and comment markers inside a phrase don't prevent a match. No shuffle is required.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.llm.frames import BatchColumns, map_batches, slice_batches, to_utf8_bytes
from stopclock.llm.license_expressions import (
    MalformedExpressionError,
    LicenseEvaluation,
    combine,
    evaluate,
    evaluate_identifier,
    to_postfix,
)
from stopclock.llm.texts import TextBatch

# Common notice phrases mapped to their license family.
NOTICE_LABELS = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "apache license": "apache",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit licence": "mit",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software": "unlicense",
}
SPDX_TAG = "spdx license identifier"
TAG_VALUE_PATTERN = re.compile(rb"[ \t]*:([A-Za-z0-9.:+() \t-]*)")

# Confidence score per evidence type. A document gets the highest score that applies.
TAG_SCORE = 1.0
NOTICE_SCORE = 0.8
BROKEN_TAG_SCORE = 0.3

SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "tags array<struct<word: long, expression: string, valid: boolean>>, labels array<string>, "
    "expression string, terms string, score double"
)

# Translation table that lowercases word bytes and maps all other bytes to a space.
NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class PhraseMatch(NamedTuple):
    """A phrase matched at word index ``word``; ``rest`` is the document text after the match."""

    word: int
    phrase: str
    rest: memoryview

    @property
    def end(self) -> int:
        """The index of the first word after the phrase."""
        return self.word + self.phrase.count(" ") + 1


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's license notices and SPDX tags by word index, with a license summary.

    ``labels`` lists all detected license families. ``expression`` combines the valid tags with
    AND, falling back to the notices not contained in a longer one; ``terms`` is its
    restrictiveness. Both are null, and ``score`` is 0, if nothing matches, as in a null or empty
    text. Rows are processed independently, so null and duplicate ids pass through. Other columns
    are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        automaton = _build_automaton()
        empty_summary = _summarize_matches([])
        for batch in slice_batches(batches):
            n_words, matches = _find_phrase_matches(
                automaton, TextBatch.of(batch["text"])
            )
            summaries = [
                _summarize_matches(matches[row]) if row in matches else empty_summary
                for row in range(len(batch))
            ]
            columns = {
                name: [summary[name] for summary in summaries] for name in empty_summary
            }
            yield {"doc_id": batch["doc_id"], "n_words": n_words, **columns}

    return map_batches(
        docs.select(col("doc_id").cast("long"), to_utf8_bytes("text")),
        scan_batches,
        SCAN_RESULT_SCHEMA,
    )


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NOTICE_LABELS, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, texts: TextBatch
) -> tuple[np.ndarray, dict[int, list[PhraseMatch]]]:
    """Return each text's word count, and the phrase matches keyed by row for rows that have any."""
    normalized = TextBatch(
        np.frombuffer(bytes(texts.data).translate(NORMALIZATION_TABLE), np.uint8),
        texts.bounds,
    )
    words = normalized.runs(normalized.data != 32)
    space_delimited = normalized.spaced(words)
    matches: dict[int, list[PhraseMatch]] = {}
    for match_end, phrase in automaton.iter(
        " " + bytes(space_delimited.data).decode("latin-1")
    ):
        last_word = np.searchsorted(space_delimited.bounds, match_end) - 1
        row = int(np.searchsorted(words.bounds, last_word, "right")) - 1
        start_word = int(last_word - words.bounds[row]) - phrase.count(" ")
        if start_word >= 0:
            trailing_text = texts.data[
                words.ends[last_word] : texts.bounds[row + 1]
            ].data
            matches.setdefault(row, []).append(
                PhraseMatch(start_word, phrase, trailing_text)
            )
    return np.diff(words.bounds), matches


def _summarize_matches(matches: list[PhraseMatch]) -> dict[str, Any]:
    notices = []
    tags = []
    notice_licenses = {}
    tag_licenses = {}
    last_notice_end = 0
    for match in sorted(matches, key=lambda match: (match.word, -match.end)):
        if match.phrase == SPDX_TAG:
            raw_expression, evaluation = _parse_spdx_tag(match.rest)
            tags.append((match.word, raw_expression, evaluation is not None))
            if evaluation:
                tag_licenses[evaluation.text] = evaluation
        else:
            label = NOTICE_LABELS[match.phrase]
            notices.append((match.word, match.phrase, label))
            if match.end > last_notice_end:
                notice_licenses[label], last_notice_end = (
                    evaluate_identifier(label),
                    match.end,
                )
    # Many licenses start with "All rights reserved", so it only implies proprietary on its own.
    if len(notice_licenses) > 1:
        notice_licenses.pop("proprietary", None)

    declared = list((tag_licenses or notice_licenses).values())
    combined = reduce(partial(combine, "AND"), declared) if declared else None
    evidence = (
        (TAG_SCORE, tag_licenses),
        (NOTICE_SCORE, notices),
        (BROKEN_TAG_SCORE, tags),
    )
    return {
        "notices": notices,
        "tags": tags,
        "labels": sorted(
            {label for *_, label in notices}.union(
                combined.families if combined else ()
            )
        ),
        "expression": combined and combined.text,
        "terms": combined and combined.terms.name.lower(),
        "score": next((score for score, found in evidence if found), 0.0),
    }


def _parse_spdx_tag(trailing_text: memoryview) -> tuple[str, LicenseEvaluation | None]:
    value_match = TAG_VALUE_PATTERN.match(trailing_text)
    raw_expression = value_match[1].decode().strip(" \t.-") if value_match else ""
    try:
        return raw_expression, evaluate(to_postfix(raw_expression))
    except MalformedExpressionError:
        return raw_expression, None
