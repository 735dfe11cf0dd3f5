"""PII span detection within a line of text: regex matching and candidate segment generation for the CRF."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from restframe.llm.semi_markov import Lattice

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "name", "account", "identity", "address")

MAX_ENTITY_TOKENS = 16
MAX_ENTITY_SPACES = 6

# Every entity contains the last character of an anchor match. The pattern must be valid in both Python and RE2.
ANCHOR = "|".join(
    [
        r"[0-9]+|@|\bdot\b|[\[(]at[\])]",
        r"\b(?:AKIA|ASIA)[A-Z0-9]",
        r"(?i:pass(?:word|wort|wd|phrase)|pwd|secret|token|key)(?:[\"']? ?[=:] ?| is )[\"']?[A-Za-z0-9]",
        r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra|Dear|[Nn]ame is|[Nn]ame:)\.? [A-ZÀ-Þ]",
    ]
)

_ANCHOR = re.compile(ANCHOR, re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S")
_CONNECTORS = ("at", "dot")
_CUE_TOKENS = 4
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")


class Span(NamedTuple):
    """An entity at code point offsets ``[start, end)``. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` has 12 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        12 <= len(digits) <= 19
        and (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


# Optional groups let the regex consume a long run once instead of failing and retrying at every character.
_BASE_PATTERNS = (
    (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: match[1],
    ),
    (
        re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
        lambda match: match[1]
        and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        ),
    ),
    (
        re.compile(r"[0-9](?:[ -]?[0-9]++)++"),
        lambda match: is_card_number(_extract_digits(match[0])),
    ),
    (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
)


def find_base_spans(line: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, valid card numbers and international phone numbers.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation.
    """
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(_BASE_PATTERNS)
        if kind or "@" in line
        for match in pattern.finditer(line)
        if is_valid(match)
    )


class TokenizedLine:
    """A line split into tokens: alphanumeric runs and individual other non-whitespace characters."""

    def __init__(self, text: str) -> None:
        self._text = text
        matches = list(_TOKEN.finditer(text))
        self._tokens = [match[0] for match in matches]
        self.starts = [match.start() for match in matches]
        self.ends = [match.end() for match in matches]
        gaps = (" " * (end < start) for end, start in zip([0, *self.ends], self.starts))
        self._shapes = [
            gap + _get_token_shape(token) for gap, token in zip(gaps, self._tokens)
        ]

    def lattices(
        self, excluded_spans: Sequence[Span] = ()
    ) -> Iterator[tuple[int, Lattice]]:
        """Yield the start token index and lattice of each run of tokens that may contain entities.

        Entities never cross runs or overlap ``excluded_spans``, so each run is decoded independently.
        """
        size = len(self._tokens)
        is_anchor, is_free = [False] * size, [True] * size
        for match in _ANCHOR.finditer(self._text):
            is_anchor[self._token_at(match.end() - 1)] = True
        for span in excluded_spans:
            for index in range(*self.tokens_of(span)):
                is_anchor[index] = is_free[index] = False
        anchors_before = [0, *accumulate(is_anchor)]
        breaks = (
            i
            for i in range(1, size)
            if not (is_free[i - 1] and is_free[i] and self._may_join(i))
        )
        for run_start, run_end in pairwise([0, *breaks, size]):
            if anchors_before[run_start] < anchors_before[run_end]:
                yield run_start, Lattice(
                    run_end - run_start,
                    partial(self._candidates, anchors_before, run_start),
                )

    def tokens_of(self, span: Span) -> tuple[int, int]:
        """Return the half-open range of token indices that ``span`` overlaps."""
        return self._token_at(span.start), self._token_at(span.end - 1) + 1

    def _candidates(
        self, anchors_before: list[int], run_start: int, relative_end: int
    ) -> dict[int, list[str]]:
        """Return the features of anchored segments ending at ``relative_end``, keyed by start within the run."""
        end = run_start + relative_end
        n_spaces = 0
        candidates = {}
        if not self._tokens[end - 1].isalnum():
            return candidates
        for start in reversed(range(max(run_start, end - MAX_ENTITY_TOKENS), end)):
            token = self._tokens[start]
            if anchors_before[start] < anchors_before[end] and (
                token.isalnum() or token in "+("
            ):
                candidates[start - run_start] = self._features(start, end)
            n_spaces += self._shapes[start].startswith(" ")
            if n_spaces > MAX_ENTITY_SPACES:
                break
        return candidates

    def _token_at(self, offset: int) -> int:
        return bisect_right(self.starts, offset) - 1

    def _may_join(self, index: int) -> bool:
        """Return whether the token at ``index`` can belong to the same entity as the previous token.

        A single space is allowed, but next to a lowercase word only in an address spelled with "at" or "dot".
        """
        gap = self.starts[index] - self.ends[index - 1]
        pair = self._tokens[index - 1 : index + 1]
        if gap != 1:
            return gap == 0
        if not any(word.isalpha() and word.islower() for word in pair):
            return True
        context = self._tokens[
            max(index - 1 - (pair[0] in "])"), 0) : index + 1 + (pair[1] in "[(")
        ]
        return any(word in _CONNECTORS for word in context)

    def _features(self, start: int, end: int) -> list[str]:
        """Extract the shape, content and context features of a segment."""
        tokens = self._tokens[start:end]
        text = self._text[self.starts[start] : self.ends[end - 1]]
        shape = "".join(self._shapes[start:end]).lstrip(" ")
        short_shape = shape.translate(_STRIP_DIGITS_TABLE)
        shape_classes = "".join(sorted(set(short_shape)))
        digits = _extract_digits(text)
        left_context = self._neighbour(start, -1)
        right_context = self._neighbour(end - 1, 1)
        preceding = (
            word.lower()
            for word in reversed(self._tokens[max(start - _CUE_TOKENS, 0) : start])
        )
        cue = next(
            (
                word
                for word in preceding
                if word.isalnum() and word not in ("is", "number")
            ),
            "",
        )
        return [
            "bias",
            f"shape {shape}",
            f"outline {short_shape}",
            f"makeup {shape_classes}",
            f"digits {min(len(digits), 24)} {shape_classes.strip(' ()+-./')} {is_card_number(digits)}",
            f"head {tokens[0][:4] if len(tokens[0]) > 15 else tokens[0].lower() if tokens[0].isalpha() else text[0]}",
            f"tail {tokens[-1].lower() if tokens[-1].isalpha() else ''}",
            f"inside {[word for word in ('@', *_CONNECTORS) if word in tokens[1:-1]]}",
            f"brackets {text.count('(') - text.count(')')}",
            f"before {left_context} {short_shape[0]}",
            f"after {short_shape[-1]} {right_context}",
            f"cue {cue}",
            f"cue {cue} {shape_classes}",
        ]

    def _neighbour(self, edge_index: int, step: int) -> str:
        """Return the shape classes of up to two tokens beyond a segment's edge that could extend it."""
        context_shape = ""
        for index in (edge_index + step, edge_index + 2 * step):
            if not 0 <= index < len(self._tokens):
                break
            left, right = sorted((index - step, index))
            shape_class = self._shapes[index].lstrip(" ")[0]
            if self.ends[left] < self.starts[right]:
                return context_shape + (
                    f" {shape_class}"
                    if not context_shape and shape_class in "dA)("
                    else ""
                )
            context_shape += shape_class
        return context_shape


def _get_token_shape(token: str) -> str:
    """Return a token's shape class, with a length bucket unless it is a symbol or an ordinary word."""
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if not token.isalnum():
        return token
    if token.isalpha() and (token.islower() or token.istitle()):
        return "a" if token.islower() else "A"
    length_bucket = len(token).bit_length()
    if token.isalpha():
        return f"{'U' if token.isupper() else 'c'}{length_bucket}"
    return f"{'h' if re.fullmatch('[0-9a-fA-F]+', token) else 'M' if token.isupper() else 'm'}{length_bucket}"
