"""Locate old field values in the new records and assign non-overlapping extents to the fields.

Offsets are zero-based and ends are exclusive. Because of blanks and leading zeros, many extents can match the same
value, so each vote covers a range of starts and a range of ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

FORMS = TEXT, NUMBER, CASE, DATE = "text", "number", "case", "date"
OPEN_END = (1 << 31) - 2

# How far an extent's match count may fall below the best extent's, as a percentage of the field's pairs.
TOLERANCE_PERCENT = 5
MAX_SEARCH_STEPS = 5000


class FieldVotes(NamedTuple):
    """A field's layout extent, pair count and votes by form. Each vote row holds a start range, end range and count."""

    start: int
    end: int
    pairs: int
    votes: Mapping[str, np.ndarray]

    def explained(self, form: str, start: int, ends: np.ndarray) -> np.ndarray:
        """Count the pairs matched by the extent from ``start`` to each of ``ends``."""
        votes = self.votes.get(form, np.zeros((0, 5), int))
        _, _, first_end, last_end, counts = votes[
            (votes[:, 0] <= start) & (start <= votes[:, 1])
        ].T
        return ((first_end <= ends[:, None]) & (ends[:, None] <= last_end)) @ counts


class _CandidateExtent(NamedTuple):
    lost_percent: int
    form: int
    start: int
    end: int


def compute_extent_votes(
    old_records: Sequence[str], new_records: Sequence[str], fields: Mapping[str, slice]
) -> Iterator[tuple[str, str, tuple[np.ndarray, ...]]]:
    """For each field and form, yield the first and last start and the first and last end of every match in the pairs."""
    width = max(map(len, new_records)) + 1
    chars = _to_code_point_matrix(new_records, width)
    new_chars = chars.T.copy()
    new_lower = _to_code_point_matrix(
        [_lower_preserving_length(record) for record in new_records], width
    ).T.copy()
    offsets = np.arange(width)
    blank_run_ends = np.minimum.accumulate(
        np.where(chars == ord(" "), OPEN_END, offsets)[:, ::-1], axis=1
    )[:, ::-1]
    blank_run_starts, zero_run_starts = (
        np.maximum.accumulate(
            np.where(np.roll(chars, 1, axis=1) == ord(pad_char), 0, offsets), axis=1
        )
        for pad_char in " 0"
    )
    max_old_length = max(map(len, old_records))
    max_field_end = max(
        (extent.indices(max_old_length)[1] for extent in fields.values()), default=0
    )
    old_chars = _to_code_point_matrix(
        [record[:max_field_end] for record in old_records], max_field_end
    ).T.copy()
    for name, extent in fields.items():
        values = old_chars[extent]
        lengths = ((values != ord(" ")) * np.arange(1, len(values) + 1)[:, None]).max(
            axis=0, initial=0
        )
        if not lengths.any():
            continue
        if values.max() < 128:
            lower_values = np.where(
                (ord("A") <= values) & (values <= ord("Z")), values | 32, values
            )
        else:
            lower_values = _to_code_point_matrix(
                [_lower_preserving_length(record[extent]) for record in old_records],
                len(values),
            ).T.copy()
        searches = [
            (TEXT, new_chars, values, lengths),
            (CASE, new_lower, lower_values, lengths),
        ]
        if (is_date := (lengths == 6) & _is_digit(values[:6]).all(axis=0)).any():
            searches.append(
                (DATE, new_chars, values[[4, 5, 2, 3, 0, 1]], lengths * is_date)
            )
        for form, *search_args in searches:
            rows, starts, ends = _find_occurrences(*search_args)
            yield name, form, (starts, starts, ends, blank_run_ends[rows, ends])

        signs, digits, digit_counts = _parse_numbers(values, lengths)
        rows, starts, ends = _find_occurrences(new_chars, digits, digit_counts)
        is_zero = digits[0, rows] == ord("0")
        is_negative = signs[rows]
        padded_starts = zero_run_starts[rows, starts]
        has_minus = chars[rows, padded_starts - 1] == ord("-")
        unsigned = is_zero | ~is_negative, padded_starts, starts
        signed = (
            (is_zero | is_negative) & has_minus,
            padded_starts - 1,
            padded_starts - 1,
        )
        for mask, first_start, last_start in (unsigned, signed):
            bounds = (
                blank_run_starts[rows, first_start],
                last_start,
                ends,
                blank_run_ends[rows, ends],
            )
            yield name, NUMBER, tuple(bound[mask] for bound in bounds)


def assign_field_extents(
    fields: Mapping[str, FieldVotes],
) -> dict[str, tuple[int, int]]:
    """Assign a non-overlapping, near-optimal start and end to each field of one record type.

    The current layout is kept if it is within tolerance. Fields that are not found or do not fit are omitted.
    """
    candidates = {
        name: list(_generate_candidates(field)) for name, field in fields.items()
    }
    unchanged = {
        name: (field.start, field.end)
        for name, field in fields.items()
        if _can_keep_extent(field, candidates[name])
    }
    if all(name in unchanged for name in fields if candidates[name]):
        return unchanged

    ranked_names = sorted(
        (name for name in fields if candidates[name]),
        key=lambda name: -fields[name].pairs,
    )
    for num_required in range(len(ranked_names), -1, -1):
        if (
            placed := _search_placement(
                fields,
                {name: candidates[name] for name in ranked_names[:num_required]},
                {},
                count(),
            )
        ) is not None:
            break
    for name in [
        *ranked_names[num_required:],
        *(name for name in unchanged if not candidates[name]),
    ]:
        field_candidates = candidates[name] or [
            _CandidateExtent(0, 0, *unchanged[name])
        ]
        available = [
            candidate
            for candidate in field_candidates
            if all(_are_disjoint(candidate, other) for other in placed.values())
        ]
        placed = _search_placement(fields, {name: available}, placed, count()) or placed
    return {
        name: (candidate.start, _choose_best_end(fields[name], candidate, placed))
        for name, candidate in placed.items()
    }


def _lower_preserving_length(text: str) -> str:
    return (
        lowered
        if len(lowered := text.lower()) == len(text)
        else "".join(char.lower()[0] for char in text)
    )


def _to_code_point_matrix(texts: Sequence[str], width: int) -> np.ndarray:
    """Convert each string to a row of code points, using the smallest dtype that holds them."""
    codes = np.frombuffer(
        "".join([text.ljust(width) for text in texts]).encode("utf-32-le"), "<u4"
    )
    return codes.astype(np.min_scalar_type(codes.max(initial=0))).reshape(
        len(texts), width
    )


def _is_digit(chars: np.ndarray) -> np.ndarray:
    return (ord("0") <= chars) & (chars <= ord("9"))


def _parse_numbers(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's minus flag, digits without leading zeros, and digit count (0 if it is not numeric)."""
    columns = np.arange(len(lengths))
    is_digit = _is_digit(values)
    first_non_blank = (values != ord(" ")).argmax(axis=0)
    signs = values[first_non_blank, columns] == ord("-")
    is_number = is_digit.any(axis=0) & (
        is_digit.sum(axis=0) == lengths - first_non_blank - signs
    )
    is_nonzero_digit = is_digit & (values != ord("0"))
    first_significant = np.where(
        is_nonzero_digit.any(axis=0), is_nonzero_digit.argmax(axis=0), lengths - 1
    )
    digit_counts = (lengths - first_significant) * is_number
    digit_offsets = np.minimum(
        first_significant + np.arange(max(digit_counts.max(), 1))[:, None],
        len(values) - 1,
    )
    return signs, values[digit_offsets, columns], digit_counts


def _find_occurrences(
    records: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the record index, start and end of every occurrence of each record's pattern, skipping empty patterns.

    Records and patterns are stored as columns of code points, so that every comparison reads contiguous memory.
    """
    width = len(records)
    matches = np.tile(lengths > 0, (width, 1))
    for offset in range(min(lengths.max(), width + 1)):
        past_end = lengths <= offset
        matches[: width - offset] &= (records[offset:] == patterns[offset]) | past_end
        matches[width - offset :] &= past_end
    starts, record_indices = np.divmod(np.flatnonzero(matches), len(lengths))
    return record_indices, starts, starts + lengths[record_indices]


def _generate_candidates(field: FieldVotes) -> Iterator[_CandidateExtent]:
    """Yield the shortest extents within tolerance of the best score, or none if a score of zero is within tolerance."""
    tolerance = field.pairs * TOLERANCE_PERCENT // 100
    best_score = 0
    scored_extents = []
    for form, votes in field.votes.items():
        # The total votes for a start are an upper bound on the score of any extent there, which prunes most starts.
        deltas = np.bincount(
            np.append(votes[:, 0], votes[:, 1] + 1),
            np.append(votes[:, 4], -votes[:, 4]),
        )
        upper_bounds = np.cumsum(deltas)
        for start in np.argsort(-upper_bounds, kind="stable").tolist():
            if upper_bounds[start] < max(best_score - tolerance, tolerance + 1):
                break
            ends = np.unique(votes[(votes[:, 0] <= start) & (start <= votes[:, 1]), 2])
            scores, first_indices = np.unique(
                np.maximum.accumulate(field.explained(form, start, ends)),
                return_index=True,
            )
            scored_extents += [
                (score, FORMS.index(form), start, end)
                for score, end in zip(scores, ends[first_indices].tolist())
            ]
            best_score = max(best_score, scores[-1])
    for score, *extent in scored_extents:
        if best_score > tolerance >= best_score - score:
            yield _CandidateExtent((best_score - score) * 100 // field.pairs, *extent)


def _can_keep_extent(field: FieldVotes, candidates: list[_CandidateExtent]) -> bool:
    def score(form: int, start: int, end: int) -> int:
        return field.explained(FORMS[form], start, np.array([end]))[0]

    best_score = max((score(*candidate[1:]) for candidate in candidates), default=0)
    current_score = score(0, field.start, field.end)
    return (
        current_score > 0
        and (best_score - current_score) * 100 <= field.pairs * TOLERANCE_PERCENT
    )


def _are_disjoint(left: _CandidateExtent, right: _CandidateExtent) -> bool:
    return left.end <= right.start or right.end <= left.start


def _search_placement(
    fields: Mapping[str, FieldVotes],
    candidates: dict[str, list[_CandidateExtent]],
    placed: dict[str, _CandidateExtent],
    step_counter: Iterator[int],
) -> dict[str, _CandidateExtent] | None:
    """Place fields by backtracking, fewest candidates first, preferring the same shift as a neighbouring field."""
    if not candidates:
        return placed
    name = min(candidates, key=lambda name: len(candidates[name]))
    start = fields[name].start
    shifts = sorted(
        (fields[other].start, placed[other].start - fields[other].start)
        for other in placed
    )
    shifts_before = [shift for offset, shift in shifts if offset < start]
    shifts_after = [shift for offset, shift in shifts if offset > start]
    neighbour_shifts = (shifts_before[-1:] or [0]) + shifts_after[:1]

    def sort_key(candidate: _CandidateExtent) -> tuple:
        distances = [abs(candidate.start - start - shift) for shift in neighbour_shifts]
        return (
            candidate.lost_percent,
            candidate.form,
            min(distances),
            distances,
            candidate,
        )

    for candidate in sorted(candidates[name], key=sort_key):
        if next(step_counter) > MAX_SEARCH_STEPS:
            break
        remaining = {
            other: [
                extent
                for extent in candidates[other]
                if _are_disjoint(extent, candidate)
            ]
            for other in candidates
            if other != name
        }
        if solution := _search_placement(
            fields, remaining, placed | {name: candidate}, step_counter
        ):
            return solution
    return None


def _choose_best_end(
    field: FieldVotes,
    candidate: _CandidateExtent,
    placed: Mapping[str, _CandidateExtent],
) -> int:
    """Return the highest-scoring end in the available space, breaking ties by the smallest change in field length."""
    default_end = candidate.start + field.end - field.start
    next_start = min(
        (other.start for other in placed.values() if other.start > candidate.start),
        default=OPEN_END,
    )
    ends = np.arange(
        candidate.end, min(next_start, max(default_end, candidate.end)) + 1
    )
    scores = field.explained(FORMS[candidate.form], candidate.start, ends)
    return int(ends[scores == scores.max()][-1])
