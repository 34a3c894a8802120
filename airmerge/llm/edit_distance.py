"""SQL expressions for edit distance joins: segment blocking keys and exact verification."""

from __future__ import annotations

from airmerge.functions.sql import bind, pairwise

# Largest edit distance whose banded automaton states fit in one 64-bit word.
MAX_EDITS = 4

_FIRST_BLOCK_SIZE = 8


def _length_class_keys(
    text: str, length: str, class_min_length: str, max_edits: int, placed: bool
) -> str:
    width = f"int({class_min_length} DIV {max_edits + 1})"

    def build_key(segment: int, shift: int) -> str:
        start_from_end = f"{length} - {max_edits + 1 - segment} * {width}"
        start = f"{segment} * {width}" if 2 * segment <= max_edits else start_from_end
        start = f"{start} + {1 + shift}"
        segment_hash = f"xxhash64({class_min_length}, {segment}, substring({text}, {start}, {width}))"
        return (
            f"struct({segment_hash} AS key, {start} AS start, {width} AS width)"
            if placed
            else segment_hash
        )

    keys = [
        build_key(segment, shift)
        for shift in sorted(range(-max_edits, max_edits + 1), key=abs)
        for segment in range(abs(shift), max_edits - abs(shift) + 1)
    ]
    return f"array({', '.join(keys)})"


def segment_keys(
    text: str, length: str, max_edits: int, min_length: int, placed: bool = False
) -> str:
    """Build a string's array of probe keys. The first ``max_edits + 1`` are also its index keys.

    At least one of ``max_edits + 1`` segments is unedited, and some unedited segment has no more
    edits than segments on either side of it (Li et al., "Pass-Join", VLDB 2011). Each segment is
    therefore offset from the nearer end and probed only within that many shifts. Strings of similar
    ``length`` form a length class with one segment width, and only those near a class boundary probe
    a second class. Strings shorter than ``min_length`` have no keys. If ``placed`` is true, each
    ``key`` is returned in a struct with the ``start`` and ``width`` of its segment.
    """
    class_span = 8 * max(max_edits, 1)
    class_offset = f"({length} - {min_length}) % {class_span}"
    own_keys, lower_keys, upper_keys = (
        _length_class_keys(
            text, length, f"({length} - {class_offset} + {step})", max_edits, placed
        )
        for step in (0, -class_span, class_span)
    )
    return f"""array_distinct(CASE
        WHEN {length} < {min_length} THEN array()
        WHEN {class_offset} < {max_edits} AND {length} >= {min_length + class_span} THEN concat({own_keys}, {lower_keys})
        WHEN {class_offset} >= {class_span - max_edits} THEN concat({own_keys}, {upper_keys})
        ELSE {own_keys} END)"""


def segment_probes(max_edits: int) -> str:
    """Build the ``(length_diff, segment, shift)`` probes for a shorter string's segments."""
    offsets = range(-max_edits, max_edits + 1)
    probes = (
        f"({length_diff}, {segment}, {shift})"
        for length_diff in offsets
        for shift in offsets
        for segment in range(abs(shift), max_edits - abs(length_diff - shift) + 1)
    )
    return f"array({', '.join(probes)})"


def unigram_sketch(text: str) -> str:
    """Build a 64-bit XOR sketch of the characters. One edit flips at most two bits."""
    char_mask = "shiftleft(1L, ascii(_char) % 61)"
    return f"aggregate(split({text}, ''), 0L, (_bits, _char) -> _bits ^ {char_mask})"


def bigram_sketch(text: str) -> str:
    """Build a 64-bit XOR sketch of the character bigrams. One edit flips at most four bits."""
    bigram_masks = pairwise("_chars", "shiftleft(1L, hash(_this, _next) & 63)")
    return bind(
        "_chars",
        f"split({text}, '')",
        f"aggregate({bigram_masks}, 0L, (_a, _b) -> _a ^ _b)",
    )


def passes_sketch_filter(left: str, right: str, max_edits: int, flips: int = 4) -> str:
    """Build a Hamming distance prefilter on two sketches, allowing ``flips`` bits per edit."""
    return f"(bit_count({left} ^ {right}) > {flips * max_edits}) IS NOT TRUE"


def common_prefix_length(left: str, right: str, max_length: str) -> str:
    """Build a binary search for the common prefix length, capped at ``max_length``."""
    candidate_length = "_known + shiftleft(1, _bit)"
    prefixes_match = f"substring({left}, 1, {candidate_length}) = substring({right}, 1, {candidate_length})"
    return (
        f"aggregate(sequence(int(log2({max_length} + 1)), 0, -1), 0,"
        f" (_known, _bit) -> IF({candidate_length} <= {max_length} AND {prefixes_match}, {candidate_length}, _known))"
    )


def within_edit_distance(
    left: str, left_length: str, right: str, right_length: str, max_edits: int
) -> str:
    """Build a predicate for two strings of the given lengths being at most ``max_edits`` apart.

    Runs a bit-parallel Levenshtein automaton on the band around the main diagonal (after Wu and
    Manber, 1992). One 64-bit word holds a row of diagonals per edit count, and each character
    advances them all with a few shifts. The common prefix is skipped and the remainder is scanned
    in blocks of doubling length, so little work is done once no active states remain.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the number of edits must be from 0 to {MAX_EDITS}")
    row_bits = 2 * max_edits + 2
    edit_counts = range(max_edits + 1)
    all_rows_mask = sum(1 << n_edits * row_bits for n_edits in edit_counts)
    band_mask = sum(
        1 << n_edits * row_bits + max_edits + offset
        for n_edits in edit_counts
        for offset in range(-n_edits, n_edits + 1)
    )

    def with_insertions(states: str) -> str:
        return (
            "("
            + " | ".join(
                f"shiftleft({states}, {n * (row_bits + 1)})" for n in edit_counts
            )
            + ")"
        )

    match_mask = " | ".join(
        f"IF(_chars[_at] = get(_window, _at + {diagonal}), {all_rows_mask << diagonal}L, 0L)"
        for diagonal in range(2 * max_edits + 1)
    )
    substituted_or_deleted = (
        f"shiftleft(_now, {row_bits}) | shiftleft(_now, {row_bits - 1})"
    )
    transition = f"(({with_insertions('_now')} & ({match_mask})) | {substituted_or_deleted}) & {band_mask}L"
    scan_chars = (
        "aggregate(sequence(0, size(_chars) - 1), _states,"
        f" (_now, _at) -> IF(_now = 0, 0L, {transition}))"
    )

    block_length = f"shiftleft({_FIRST_BLOCK_SIZE}, _block)"
    block_start = f"_same + {block_length} - {_FIRST_BLOCK_SIZE - 1}"
    window = f"substring(concat(space({max_edits}), {right}), {block_start}, {block_length} + {2 * max_edits})"
    scan_block = bind(
        "_chars",
        f"split(substring({left}, {block_start}, {block_length}), '')",
        bind("_window", f"split({window}, '')", scan_chars),
    )
    final_diagonal = (
        f"shiftleft({all_rows_mask}L, {right_length} - {left_length} + {max_edits})"
    )
    is_accepted = (
        f"aggregate(sequence(0, int(log2({left_length} / {_FIRST_BLOCK_SIZE} + 1))), {1 << max_edits}L,"
        f" (_states, _block) -> IF(_states = 0 OR {block_start} > {left_length}, _states, {scan_block}),"
        f" _states -> ({with_insertions('_states')} & {band_mask}L & {final_diagonal}) != 0)"
    )
    is_match = bind(
        "_same", common_prefix_length(left, right, left_length), is_accepted
    )
    return f"IF(abs({left_length} - {right_length}) <= {max_edits}, {is_match}, false)"
