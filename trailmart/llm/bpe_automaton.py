"""A DFA over tokens that accepts exactly the sequences produced by byte-pair encoding (BPE).

Construction starts from a single state that accepts any string of symbols. Each merge of u and v,
in order, adds a gadget: wherever u followed by v can be read, a transition labelled uv leads to the
same state, and transitions labelled u are redirected to a copy of their old target that has no
transition on v (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024).

All transitions with the same label share a target state, so the table only stores each state's
forbidden transitions. A state that forbids v also forbids the tokens that later merges build on v.
Labels are numbered so that these are contiguous, making each table row a short list of ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

Merge = tuple[int, int, int]


class TokenAutomaton:
    """A BPE tokenization DFA built from `merges`, given as (left, right, merged token) triples."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]):
        vocabulary = set(symbols)
        for left, right, token in merges:
            if token in vocabulary or not vocabulary.issuperset((left, right)):
                raise ValueError(
                    "every merge must make a new token out of two earlier ones"
                )
            vocabulary.add(token)
        token_symbols = self._add_gadgets(symbols, merges)
        self._lengths = [
            len(token_symbols.get(token, ())) for token in range(len(self._labels))
        ]
        self._index_spellings(token_symbols)

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether `tokens` is the canonical BPE encoding of its underlying symbols."""
        all_valid = all(self._lengths[token] for token in tokens)
        return all_valid and all(self._has_arc(*pair) for pair in pairwise(tokens))

    def encode(self, word: Sequence[int]) -> list[int]:
        """Encode the symbols in `word` as their unique accepted token sequence.

        Longer tokens are tried first. Each prefix of the word has only one accepted path, so
        backtracking never visits a position twice and encoding takes linear time.
        """
        forbidden, labels = self._lacking, self._labels
        lengths = self._lengths
        shorter = self._shorter
        trie = self._trie
        token_at = self._token_at
        path: list[int] = []
        position, size = 0, len(word)
        while position < size:
            node, cursor = 0, position
            while cursor < size and (child := trie[word[cursor]].get(node)):
                node, cursor = child, cursor + 1
            token = token_at[node]
            while path and bisect_right(forbidden[path[-1]], labels[token]) % 2:
                while shorter[token] < 0:
                    token = path.pop()
                    position -= lengths[token]
                token = shorter[token]
            path.append(token)
            position += lengths[token]
        return path

    def _has_arc(self, previous: int, token: int) -> bool:
        return bisect_right(self._lacking[previous], self._labels[token]) % 2 == 0

    def _add_gadgets(
        self, symbols: Sequence[int], merges: Sequence[Merge]
    ) -> dict[int, tuple[int, ...]]:
        """Fill `_lacking` with the ranges forbidden after each token; return the tokens' symbols."""
        forbidden_ranges = self._number_labels(symbols, merges)
        rows = self._lacking = [array("i")] * len(self._labels)
        token_symbols = {symbol: (symbol,) for symbol in symbols}
        for left, right, token in merges:
            if (
                left in token_symbols
                and right in token_symbols
                and self._has_arc(left, right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                rows[token] = rows[right]
                rows[left] = _with_range(rows[left], *forbidden_ranges[token])
        return token_symbols

    def _number_labels(
        self, symbols: Sequence[int], merges: Sequence[Merge]
    ) -> dict[int, tuple[int, int]]:
        """Fill `_labels` and return the label range that each token's gadget forbids.

        Labels are in preorder: a token precedes those that use it as their left part, latest first.
        """
        tree_sizes = [1] * (max(*symbols, *(token for _, _, token in merges), 0) + 1)
        offsets, widths = {}, {}
        for left, right, token in reversed(merges):
            offsets[token] = tree_sizes[left]
            tree_sizes[left] += tree_sizes[token]
            widths[token] = tree_sizes[right]
        labels = self._labels = array("i", [0] * len(tree_sizes))
        for symbol, end in zip(
            symbols, accumulate(tree_sizes[s] for s in symbols), strict=True
        ):
            labels[symbol] = end - tree_sizes[symbol]
        for left, _, token in merges:
            labels[token] = labels[left] + offsets[token]
        return {
            token: (labels[right], labels[right] + widths[token])
            for _, right, token in merges
        }

    def _index_spellings(self, token_symbols: dict[int, tuple[int, ...]]) -> None:
        """Build the trie used to list the tokens that match at a position, longest first."""
        self._trie: dict[int, dict[int, int]] = {}
        self._token_at = array("i", [-1])
        self._shorter = array("i", [-1] * len(self._lengths))
        for token in sorted(token_symbols, key=self._lengths.__getitem__):
            node = 0
            for symbol in token_symbols[token]:
                children = self._trie.setdefault(symbol, {})
                if node not in children:
                    children[node] = len(self._token_at)
                    self._token_at.append(self._token_at[node])
                node = children[node]
            self._shorter[token], self._token_at[node] = self._token_at[node], token


def _with_range(bounds: array, start: int, end: int) -> array:
    """Return a copy of the sorted range boundaries with [start, end) merged in."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, end)
    new_bounds = [bound for bound, idx in ((start, lo), (end, hi)) if idx % 2 == 0]
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]
