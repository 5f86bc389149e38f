"""SentencePiece text normalisation that tracks the source byte offset of each output character."""

import re
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"

# Maps the start byte offset of each rule match to its end offset and replacement.
Rules = dict[int, tuple[int, str]]


@dataclass(frozen=True)
class CharacterMap:
    """A model's compiled normalisation rules: a double-array trie over UTF-8, then NUL-terminated replacements."""

    units: np.ndarray
    replacements: bytes

    @classmethod
    def parse(cls, compiled: bytes) -> "CharacterMap":
        n_bytes = int.from_bytes(compiled[:4], "little")
        return cls(
            np.frombuffer(compiled, "<u4", n_bytes // 4, 4).astype(np.int64),
            compiled[4 + n_bytes :],
        )

    def longest_rules(self, text: bytes, starts: np.ndarray) -> Rules:
        """Return the longest matching rule at each start offset. The trie traversal is vectorised over all offsets."""

        def child_offset(unit: np.ndarray) -> np.ndarray:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        data = np.frombuffer(text + b"\0", np.uint8)
        rules = {}
        nodes = np.full(len(starts), child_offset(self.units[0]))
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            nodes, depth = nodes ^ byte, depth + 1
            units = self.units[nodes]
            is_match = (units & 0x800000FF == byte) & (byte > 0)
            starts, units = starts[is_match], units[is_match]
            nodes = nodes[is_match] ^ child_offset(units)
            has_leaf = units & 0x100 > 0
            for start, pos in zip(
                starts[has_leaf].tolist(),
                (self.units[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
            ):
                rules[start] = (
                    start + depth,
                    self.replacements[pos : self.replacements.index(0, pos)].decode(),
                )
        return rules


@dataclass(frozen=True)
class Normaliser:
    """A model's text normaliser. ``verbatim`` lists its user-defined pieces, which no rule may rewrite."""

    character_map: CharacterMap | None
    verbatim: tuple[bytes, ...]
    squeeze_spaces: bool
    add_space: bool
    space_follows: bool

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """Return the normalised text and each character's UTF-8 byte offset in ``text``, plus a final end offset."""
        data = text.encode()
        offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
        rules = self._rules(data, offsets[:-1])
        start = _skip_leading_spaces(data, rules) if self.squeeze_spaces else 0
        if start == len(data):
            return "", offsets[-1:]
        if rules:
            text, offsets = _apply_rules(data, offsets, rules)
        if self.squeeze_spaces:
            text, offsets = _collapse_spaces(text, offsets)
        if self.add_space and not self.space_follows:
            text = " " + text
            offsets = np.concatenate([[start], offsets])
        if self.squeeze_spaces:
            text = text.rstrip(" " + SPACE_MARK)
            offsets = offsets[: len(text) + 1]
        if self.add_space and self.space_follows:
            text = text + " "
            offsets = np.concatenate([offsets, offsets[-1:]])
        return text, offsets

    def _rules(self, data: bytes, starts: np.ndarray) -> Rules:
        if not self.character_map:
            return {}
        rules = self.character_map.longest_rules(data, starts)
        if self.verbatim:
            pattern = b"(?=(%s))" % b"|".join(
                map(re.escape, sorted(self.verbatim, key=len, reverse=True))
            )
            rules |= {
                match.start(): (match.end(1), match[1].decode())
                for match in re.finditer(pattern, data)
            }
        return rules


def _skip_leading_spaces(data: bytes, rules: Rules) -> int:
    start = 0
    while start < len(data):
        end, replacement = rules.get(start, (start + 1, chr(data[start])))
        if replacement != " ":
            break
        start = end
    return start


def _apply_rules(
    data: bytes, offsets: np.ndarray, rules: Rules
) -> tuple[str, np.ndarray]:
    """Apply rules by leftmost-longest match. Every character of a replacement maps to the match's start offset."""
    parts = []
    cursor = 0
    char_counts = np.bincount(offsets)
    for start, (end, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [data[cursor:start].decode(), replacement]
            char_counts[start:end] = 0
            char_counts[start], cursor = len(replacement), end
    return "".join([*parts, data[cursor:].decode()]), np.repeat(
        offsets, char_counts[offsets]
    )


def _collapse_spaces(text: str, offsets: np.ndarray) -> tuple[str, np.ndarray]:
    """Strip leading spaces and collapse each remaining run of spaces to its first space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_space = code_points == ord(" ")
    keep_mask = ~(is_space & np.concatenate([[True], is_space])[:-1])
    return (
        code_points[keep_mask].tobytes().decode("utf-32-le"),
        offsets[np.append(keep_mask, True)],
    )
