"""Count the pieces in a unigram model's Viterbi segmentation without reconstructing the path."""

import heapq
import math
import operator
import re
from collections.abc import Mapping

import ahocorasick

# The character that represents a space in normalised text.
SPACE_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 2**19, 40
_WORD = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")


class PieceCounter(dict):
    """Counts the pieces in normalised texts. The dict itself caches the counts of recent words."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.known_chars = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        # If no piece crosses a word boundary, each word can be segmented independently.
        self.words_apart = SPACE_MARKER in scores and all(map(_WORD.fullmatch, scores))

    def count(self, text: str) -> int:
        """Return the number of pieces in the text."""
        return sum(
            map(self.__getitem__, _WORD.findall(text) if self.words_apart else [text])
        )

    def __missing__(self, word: str) -> int:
        count = self._best_path_length(word)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _REMEMBERED_CHARS:
            self[word] = count
        return count

    def _best_path_length(self, text: str) -> int:
        """Run the Viterbi forward pass, tracking the best score and piece count per character.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces the current best. Ties therefore go to the path with the longest final piece.
        """
        matches = self.automaton.iter(text)
        if not self.known_chars.issuperset(text):
            unknown_matches = (
                (
                    pos,
                    (
                        1,
                        self.unknown_score,
                        len(char.encode()) if self.byte_fallback else None,
                    ),
                )
                for pos, char in enumerate(text)
                if char not in self.known_chars
            )
            matches = heapq.merge(matches, unknown_matches, key=operator.itemgetter(0))

        # The extra trailing entries represent the start of the text, accessed as index -1.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = -2
        for end, (length, score, n_pieces) in matches:
            score += scores[end - length]
            if score > scores[end]:
                if n_pieces is None:
                    # Consecutive unknown characters count as one piece.
                    n_pieces = int(last_unknown != end - 1)
                    last_unknown = end
                scores[end], counts[end] = score, counts[end - length] + n_pieces
        return counts[len(text) - 1]
