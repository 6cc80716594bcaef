"""SQL expression builders for finding, merging and replacing text spans within a row.

A span has a zero-based `start` (inclusive) and `end` (exclusive), measured in code points. Cost is
roughly linear in the text length, even with a hundred thousand matches.
"""

from collections.abc import Callable

from cartcast.functions import literals

# Maximum number of context characters kept on each side of a match.
CONTEXT_CHARS = 32

_SCAN_GROUP_SIZE = 256


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, evaluating `value` only once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Build an inclusive prefix scan over an integer array, with an initial value of 0.

    Appending to an array copies it, so the scan runs within small chunks and then across them.
    """

    def accumulate(items: str, initial: str) -> str:
        step = f"concat(so_far, array({combine('element_at(so_far, -1)', 'item')}))"
        return f"aggregate({items}, array({initial}), (so_far, item) -> {step})"

    chunks = f"transform(sequence(0, size(numbers), {_SCAN_GROUP_SIZE}), skip -> slice(numbers, skip + 1, {_SCAN_GROUP_SIZE}))"
    chunk_totals = f"transform(parts, part -> aggregate(part, 0, (total, item) -> {combine('total', 'item')}))"
    chunk_scans = f"flatten(transform(parts, (part, part_no) -> slice({accumulate('part', 'carried[part_no]')}, 2, {_SCAN_GROUP_SIZE})))"
    return let(
        "parts",
        let("numbers", values, chunks),
        let("carried", accumulate(chunk_totals, "0"), chunk_scans),
    )


def matches(text: str, pattern: str) -> str:
    """Find the leftmost non-overlapping matches of a Java regex, which must not produce empty matches.

    Each match has `start`, `end`, `value`, and `before` and `after` context truncated at adjacent matches.
    Spark does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """
    pattern = literals.text(pattern)
    end_offsets = prefix_scan(
        "transform(found, (one, i) -> length(gaps[i]) + length(one))",
        lambda a, b: f"{a} + {b}",
    )
    match_struct = (
        "struct(stop - length(found[i]) AS start, stop AS end, found[i] AS value, "
        f"right(gaps[i], {CONTEXT_CHARS}) AS before, left(gaps[i + 1], {CONTEXT_CHARS}) AS after)"
    )
    match_spans = let(
        "gaps",
        f"split({text}, {pattern}, -1)",
        f"transform({end_offsets}, (stop, i) -> {match_struct})",
    )
    return let(
        "found",
        f"regexp_extract_all({text}, {pattern}, 0)",
        f"if(size(found) = 0, array(), {match_spans})",
    )


def running_max_end(spans: str) -> str:
    """Compute the running maximum of `end` before each span and after the last. Spans must be sorted by start."""
    max_ends = prefix_scan(
        f"transform({spans}, span -> span.end)", lambda a, b: f"greatest({a}, {b})"
    )
    return f"concat(array(0), {max_ends})"


def redact_spans(text: str, spans: str) -> str:
    """Replace each span in the text with its uppercase `kind` in brackets. Overlapping spans are merged."""

    def slice_text(start: str, end: str) -> str:
        # UTF-32 allows slicing by code point without a scan. Prepend a BOM so one in the text survives decoding.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment = (
        f"concat({slice_text('covered[i]', 'span.start')}, '[', upper(span.kind), ']')"
    )
    joined_segments = f"array_join(transform(ordered, (span, i) -> if(span.start < covered[i], '', {segment})), '')"
    full_text = f"concat({joined_segments}, {slice_text('element_at(covered, -1)', f'length({text})')})"
    redacted_text = let(
        "covered",
        running_max_end("ordered"),
        let("wide", f"encode({text}, 'UTF-32')", full_text),
    )
    sort_key = "struct(span.start AS start, -span.end AS longest_first, span.end AS end, span.kind AS kind)"
    sorted_spans = f"sort_array(transform({spans}, span -> {sort_key}))"
    return let(
        "ordered", sorted_spans, f"if(size(ordered) = 0, {text}, {redacted_text})"
    )


def format_spans(spans: str) -> str:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
