"""Secret candidate detection: regex rule matches, and token-like strings for a model to classify."""

import re
import string

import numpy as np

from tillcast.llm.texts import Spans, Texts, lengths_to_offsets, count_per_segment

# Rule kind -> (pattern, minimum secret length). The secret is the last capture group, or the whole match if none.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
ANY_RULE_PATTERN = "|".join(pattern for pattern, _ in RULES.values())

_COMPILED_RULES = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
]
_IS_TOKEN_BYTE = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits + "+/_-").encode())
)

# Minimum candidate lengths: _LONG for any run of token characters, _SHORT for a run that contains a digit.
_LONG, _SHORT = 16, 8


def find_rule_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each rule's leftmost non-overlapping matches of sufficient length, in rule order.

    Args:
        whole_matches: Return the span of the whole match, including the name the secret is assigned to.
    """
    return [
        (kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, pattern, min_length in _COMPILED_RULES
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def find_candidates(texts: Texts) -> Spans:
    """Return the runs of letters, digits and ``+/_-`` that are long enough to be a key or a password."""
    runs = texts.runs(_IS_TOKEN_BYTE[texts.data])
    has_digit = np.zeros(len(runs.starts), bool)
    has_digit[
        np.searchsorted(
            runs.starts, np.flatnonzero(texts.data - np.uint8(48) < 10), "right"
        )
        - 1
    ] = True
    is_candidate = runs.ends - runs.starts >= np.where(has_digit, _SHORT, _LONG)
    return Spans(
        runs.starts[is_candidate],
        runs.ends[is_candidate],
        lengths_to_offsets(count_per_segment(is_candidate, runs.bounds)),
    )
