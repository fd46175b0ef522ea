"""Marginal word probabilities, summed over all segmentations into the pieces of a subword vocabulary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from spotwatt.llm.batches import to_flat_bytes, run_starts

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A lattice uses about 150 bytes of memory per input byte.
_BYTES_PER_LATTICE = 1 << 16


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte boundaries and arcs are piece occurrences.

    Attributes:
        entries, exits: Start and end node of each word. Nodes are numbered consecutively across all words.
        words, sources, targets, pieces: Word index, source node, target node and piece id of each arc.
    """

    entries: np.ndarray
    exits: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths to each node, advancing all words one byte at a time."""
        log_probs = np.full(
            np.abs(self.exits - self.entries).sum() + len(self.entries), -np.inf
        )
        log_probs[self.entries] = 0
        depths = np.abs(self.targets - self.entries[self.words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sources = self.sources[order]
        targets = self.targets[order]
        weights = log_weights[self.pieces[order]]
        for start, end in pairwise([*run_starts(depths[order]).tolist(), len(order)]):
            np.logaddexp.at(
                log_probs,
                targets[start:end],
                log_probs[sources[start:end]] + weights[start:end],
            )
        return log_probs

    def reversed(self) -> "_Lattice":
        return replace(
            self,
            entries=self.exits,
            exits=self.entries,
            sources=self.targets,
            targets=self.sources,
        )


class _Trie:
    """Byte-level trie of the pieces, traversed from every byte offset in a batch of words at once."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> _Lattice:
        data, offsets = to_flat_bytes(pc.binary_join_element_wise("", words, " "))
        offsets = offsets.astype(np.int32)
        all_word_ids = np.arange(len(words), dtype=np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        word_ids = np.repeat(all_word_ids, np.diff(offsets))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        arcs = [np.zeros((4, 0), np.int32)]
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + length]) + 1
            piece_ids = self._piece_at[nodes]
            length = length + 1
            matched = np.flatnonzero(piece_ids >= 0)
            sources = starts[matched] + word_ids[matched]
            arcs.append(
                np.stack(
                    [word_ids[matched], sources, sources + length, piece_ids[matched]]
                )
            )
            active = np.flatnonzero(
                (nodes > 0) & (starts + length < offsets[word_ids + 1])
            )
            starts = starts[active]
            word_ids = word_ids[active]
            nodes = nodes[active]
        return _Lattice(
            offsets[:-1] + all_word_ids, offsets[1:] + all_word_ids, *np.hstack(arcs)
        )


@dataclass(frozen=True)
class PieceModel:
    """Unigram subword model. Words are prefixed with a space, and texts end with an end-of-sequence (EOS) token.

    Attributes:
        pieces: Vocabulary of byte strings. Includes all 256 single bytes, so every word has a segmentation.
        log_weights: Natural log probability of each piece, followed by that of the EOS token.
    """

    pieces: tuple[bytes, ...]
    log_weights: np.ndarray
    _trie: _Trie

    @classmethod
    def of(cls, weights: dict[bytes, float], eos_weight: float) -> "PieceModel":
        """Build a model by normalising positive weights. Missing single bytes default to the minimum weight."""
        piece_weights = (
            dict.fromkeys((bytes([byte]) for byte in range(256)), min(weights.values()))
            | weights
        )
        all_weights = np.array([*piece_weights.values(), eos_weight])
        pieces = tuple(piece_weights)
        return cls(pieces, np.log(all_weights / all_weights.sum()), _Trie(pieces))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that only rank the
        pieces, so they are converted to probabilities using Zipf's law. The EOS token gets the median weight.
        """
        model = SentencePieceProcessor(model_file=path)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.searchsorted(np.sort(-scores), -scores, side="right")
        else:
            weights = np.exp(scores)
        pieces = (
            model.id_to_piece(n).replace(_WORD_BOUNDARY_MARKER, " ").encode()
            for n in ids
        )
        return cls.of(
            dict(zip(pieces, weights.tolist(), strict=True)), float(np.median(weights))
        )

    @property
    def log_end(self) -> float:
        return float(self.log_weights[-1])

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        log_probs = np.empty(len(words))
        for span, lattice in self._lattices(words):
            log_probs[span] = lattice.forward(self.log_weights)[lattice.exits]
        return log_probs

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting the words by ``counts``."""
        piece_counts = np.zeros(len(self.pieces))
        for span, lattice in self._lattices(words):
            log_alpha = lattice.forward(self.log_weights)
            log_beta = lattice.reversed().forward(self.log_weights)
            arc_log_probs = (
                log_alpha[lattice.sources]
                + self.log_weights[lattice.pieces]
                + log_beta[lattice.targets]
            )
            arc_counts = np.exp(
                arc_log_probs
                + (np.log(counts[span]) - log_alpha[lattice.exits])[lattice.words]
            )
            piece_counts += np.bincount(lattice.pieces, arc_counts, len(self.pieces))
        return piece_counts

    def updated(self, counts: np.ndarray, prior_strength: float) -> "PieceModel":
        """Return a model re-estimated from piece and EOS ``counts``.

        The current weights act as a prior totalling ``prior_strength`` pseudo-counts.
        """
        smoothed_counts = counts + prior_strength * np.exp(self.log_weights)
        return replace(
            self, log_weights=np.log(smoothed_counts / smoothed_counts.sum())
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        _, offsets = to_flat_bytes(words)
        for start, end in pairwise(
            [*run_starts(offsets[:-1] // _BYTES_PER_LATTICE), len(words)]
        ):
            yield slice(start, end), self._trie.lattice(words[start:end])
