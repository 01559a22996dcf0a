"""Cutting texts into the pieces that byte-level BPE encodes one by one.

The cut follows the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

as a deterministic machine with eight states over nine kinds of characters.
Many texts run at once: each chunk of characters is turned into a map from
entry state to exit state, the maps are composed by a prefix scan, and with
the entry states known every chunk marks where its pieces start.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np

CHUNK = 64
BATCH_CHARS = 1_000_000

LETTER, NUMBER, OTHER, SPACE_BEFORE_WORD, BREAK_BEFORE_WORD, INNER_SPACE, SHORT_ENDING, LONG_ENDING, END = range(9)
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_SPACE, LAST_OF_ENDING, FIRST_OF_ENDING = range(8)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_kinds() -> np.ndarray:
    """Letter, number, white space (as INNER_SPACE) or other, for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            kinds[code] = LETTER
        elif kind == "N":
            kinds[code] = NUMBER
    kinds[WHITE_SPACE] = INNER_SPACE
    return kinds


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, both at ``kind * 8 + state``."""
    state, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (INNER_SPACE, IN_SPACE)):
        state[kind] = inside
        starts[kind, inside] = False
    for kind, first in ((SHORT_ENDING, LAST_OF_ENDING), (LONG_ENDING, FIRST_OF_ENDING)):
        state[kind] = first
        state[kind, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS  # there the apostrophe belongs to a run of signs
        starts[kind, IN_OTHERS] = False
    state[SPACE_BEFORE_WORD] = AFTER_SPACE
    state[BREAK_BEFORE_WORD] = START
    starts[:, AFTER_SPACE] = False
    state[:END, LAST_OF_ENDING], state[:END, FIRST_OF_ENDING] = START, LAST_OF_ENDING
    starts[:, [LAST_OF_ENDING, FIRST_OF_ENDING]] = False
    state[END], starts[END] = START, True
    return state.ravel(), starts.ravel()


NEXT_STATE, STARTS_PIECE = _machine()


def _kinds(codes: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The kind of each character, told with the one or two characters after it."""
    kinds = table[codes]
    kinds[ends] = END
    space = np.flatnonzero(kinds == INNER_SPACE)
    space = space[kinds[space + 1] < SPACE_BEFORE_WORD]
    kinds[space] = np.where(codes[space] == 0x20, SPACE_BEFORE_WORD, BREAK_BEFORE_WORD)
    quote = np.flatnonzero(codes[:-2] == ord("'"))
    after, second = codes[quote + 1], codes[quote + 2]
    kinds[quote[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    for a, b in ("re", "ve", "ll"):
        kinds[quote[(after == ord(a)) & (second == ord(b))]] = LONG_ENDING
    return kinds


def _piece_starts(kinds: np.ndarray) -> np.ndarray:
    rows = -(-len(kinds) // CHUNK)
    steps = np.full(rows * CHUNK, END, np.uint8)
    steps[: len(kinds)] = kinds
    steps = np.ascontiguousarray(steps.reshape(rows, CHUNK).T) * np.uint8(8)
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        maps = NEXT_STATE[step[:, None] + maps]
    reach = 1
    while reach < rows:  # afterwards row i maps the state before chunk 0 to the state after chunk i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.append(np.uint8(START), maps[:-1, START])
    starts = np.empty((CHUNK, rows), bool)
    for i, step in enumerate(steps):
        at = step + state
        starts[i] = STARTS_PIECE[at]
        state = NEXT_STATE[at]
    return np.flatnonzero(starts.T.ravel()[: len(kinds)])


def cut(texts: list[str], table: np.ndarray) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and how many each text has."""
    joined = "\0".join([*texts, "\0"])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _kinds(codes, np.append(ends, len(codes) - 1), table)
    starts = _piece_starts(kinds)
    is_piece = kinds[starts] != END
    bounds = starts.tolist()
    pieces = [joined[a:b] for a, b, real in zip(bounds, bounds[1:], is_piece.tolist()) if real]
    return pieces, np.diff(np.searchsorted(starts[is_piece], ends), prepend=0)


def in_batches(sizes: list[int]) -> list[slice]:
    """Slices of texts of these sizes, of about ``BATCH_CHARS`` characters each; a longer text stands alone."""
    slices, first, size = [], 0, 0
    for i, own in enumerate(sizes):
        if i > first and size + own > BATCH_CHARS:
            slices.append(slice(first, i))
            first, size = i, 0
        size += own
    return [*slices, slice(first, len(sizes))] if sizes else []


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[str, int]]:
    """Token ids by their bytes, the merges in order, and the special tokens of a byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Printable Latin-1 characters stand for their own byte, the characters from 256 on for the others.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    raw = lambda token: bytes(map(byte_of.__getitem__, token))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    return vocabulary, [(raw(a), raw(b)) for a, b in merges], special
