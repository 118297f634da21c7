"""Count tokens per document and attribute them to sections or fields.

Tokens can cross section boundaries, so encoding sections separately would not match what a model
sees. Instead, each document is encoded once in full, and its tokens' character spans are joined to
its section spans. A token that overlaps multiple sections is assigned by an attribution rule:

``largest``  the section with the largest character overlap, with ties going to the earliest;
``first``    the first overlapping section;
``last``     the last overlapping section.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from salesprep.llm import arrays
from salesprep.llm.bpe import Vocabulary
from salesprep.llm.columns import text_of
from salesprep.llm.per_text import annotate

AttributionRule = Literal["largest", "first", "last"]

# Matches a line together with its trailing newlines.
LINE_PATTERN = r"[^\n]+\n*|\n+"

_SPANS_TYPE = "array<struct<name:string,start:long,end:long>>"
_COUNTS_SCHEMA = (
    "n_tokens long, crossing_tokens long, outside_tokens long, "
    "sections array<struct<name:string,start:long,end:long,n_tokens:long>>"
)


class Spans(NamedTuple):
    """Half-open intervals with both starts and ends in ascending order."""

    starts: np.ndarray
    ends: np.ndarray


def count_section_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = LINE_PATTERN,
    *,
    rule: AttributionRule = "largest",
    text: Column | str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and a ``sections`` array of (name, start, end, n_tokens) structs.

    The ``sections`` argument is either a regex whose matches are the sections, named after the
    matching group, or an array column of (name, start, end) structs. Spans are zero-based,
    end-exclusive code point offsets. ``crossing_tokens`` counts tokens that overlap multiple
    sections and are assigned by ``rule``. ``outside_tokens`` counts tokens in no section, so it
    and the section counts sum to ``n_tokens``.

    Spans are sorted and clipped to the text. Overlapping characters go to the earlier span, and a
    span with a null bound is empty. Null or empty text has no tokens, a null array has no sections,
    and texts are never truncated. The new columns overwrite any with the same name. Other columns
    and duplicate rows are preserved, and empty input gives empty output.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"the rule must be one of {get_args(AttributionRule)}")

    def count_by_spans(
        vocabulary: Vocabulary, texts: pa.Array, spans: pa.ListArray
    ) -> list:
        return _count(vocabulary, texts, spans, rule)

    if isinstance(sections, Column):
        return annotate(
            docs,
            vocabulary,
            count_by_spans,
            _COUNTS_SCHEMA,
            text,
            sections.cast(_SPANS_TYPE),
        )

    def count_by_pattern(vocabulary: Vocabulary, texts: pa.Array) -> list:
        return count_by_spans(vocabulary, texts, _find_match_spans(texts, sections))

    return annotate(docs, vocabulary, count_by_pattern, _COUNTS_SCHEMA, text)


def count_field_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    *,
    separator: str = "\n\n",
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Apply :func:`count_section_tokens` to the concatenation of several columns, such as title
    and body. Each field is a section, and null fields are treated as empty."""
    spans, start = [], lit(0)
    for name in fields:
        end = start + length(text_of(name))
        spans.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    full_text = concat_ws(separator, *map(text_of, fields))
    return count_section_tokens(
        docs, vocabulary, array(*spans), rule=rule, text=full_text
    )


def assign_tokens_to_sections(
    tokens: Spans, sections: Spans, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray]:
    """Use an interval join to find each token's section (or -1) and whether it overlaps several."""
    first_token_idx = np.searchsorted(tokens.ends, sections.starts, "right")
    token_counts = (
        np.searchsorted(tokens.starts, sections.ends, "left") - first_token_idx
    )
    token_counts[sections.starts == sections.ends] = 0
    token_idx = arrays.concat_ranges(first_token_idx, token_counts)
    section_idx = arrays.segment_ids(token_counts)
    assignments = np.full(len(tokens.starts), -1, np.int32)
    assignments[token_idx] = section_idx

    is_crossing = np.bincount(token_idx, minlength=len(assignments)) > 1
    crossing_pairs = np.flatnonzero(is_crossing[token_idx])
    token_idx = token_idx[crossing_pairs]
    section_idx = section_idx[crossing_pairs]
    overlap = np.minimum(
        tokens.ends[token_idx], sections.ends[section_idx]
    ) - np.maximum(tokens.starts[token_idx], sections.starts[section_idx])
    sort_key = {"largest": -overlap, "first": section_idx, "last": -section_idx}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    best_pairs = order[arrays.run_starts(token_idx[order])]
    assignments[token_idx[best_pairs]] = section_idx[best_pairs]
    return assignments, is_crossing


def _count(
    vocabulary: Vocabulary, texts: pa.Array, spans: pa.ListArray, rule: AttributionRule
) -> list:
    """Count tokens for a chunk of texts, concatenated so that only one interval join is needed."""
    token_ids = vocabulary.encode(texts)
    token_counts = pc.list_value_length(token_ids).to_numpy()
    text_offsets = arrays.segment_offsets(pc.utf8_length(texts).to_numpy())
    section_counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    text_idx = arrays.segment_ids(section_counts)
    names, sections = _normalize_section_spans(spans.flatten(), text_idx, text_offsets)
    text_starts = text_offsets[text_idx]

    assignments, is_crossing = assign_tokens_to_sections(
        _token_spans(vocabulary, texts, token_ids), sections, rule
    )
    tokens_per_section = np.bincount(assignments + 1, minlength=len(names) + 1)[1:]
    fields = [
        names,
        sections.starts - text_starts,
        sections.ends - text_starts,
        tokens_per_section,
    ]
    section_structs = pa.StructArray.from_arrays(
        fields, ["name", "start", "end", "n_tokens"]
    )
    return [
        token_counts,
        arrays.segment_sums(is_crossing, token_counts),
        arrays.segment_sums(assignments < 0, token_counts),
        pa.ListArray.from_arrays(
            arrays.segment_offsets(section_counts), section_structs
        ),
    ]


def _token_spans(
    vocabulary: Vocabulary, texts: pa.Array, token_ids: pa.ListArray
) -> Spans:
    """Return each token's character span. Tokens that split a multibyte character all include it."""
    utf8_bytes = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    cumulative_chars = np.cumsum(utf8_bytes & 0xC0 != 0x80, dtype=np.int32)
    byte_lengths = (
        pc.binary_length(vocabulary.tokens).take(token_ids.flatten()).to_numpy()
    )
    byte_offsets = arrays.segment_offsets(byte_lengths)
    return Spans(
        cumulative_chars[byte_offsets[:-1]] - 1, cumulative_chars[byte_offsets[1:] - 1]
    )


def _normalize_section_spans(
    spans: pa.StructArray, text_idx: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, Spans]:
    """Return section names and disjoint, chunk-relative spans, given each section's text index."""
    text_starts = text_offsets[text_idx]
    text_ends = text_offsets[text_idx + 1]
    names, starts, ends = spans.flatten()
    lengths = pc.subtract(ends, starts).fill_null(0).to_numpy().clip(min=0)
    starts = starts.fill_null(0).to_numpy() + text_starts
    order = np.lexsort((starts, text_idx))
    ends = np.maximum.accumulate((starts + lengths)[order].clip(text_starts, text_ends))
    starts = starts[order].clip(text_starts, text_ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return names.take(order), Spans(starts, ends)


def _find_match_spans(texts: pa.Array, pattern: str) -> pa.ListArray:
    find_matches = regex.compile(pattern).finditer
    spans = [
        [(m.lastgroup, *m.span()) for m in find_matches(text)]
        for text in texts.to_pylist()
    ]
    return pa.array(
        spans, pa.list_(pa.struct({"name": "string", "start": "int64", "end": "int64"}))
    )
