"""Encoding and decoding of texts with a SentencePiece model.

A text is cut into words (a run of spaces with what follows), and each distinct
word is encoded once per batch by a Viterbi search in numpy.  Words of equal
length advance together: hashes of all their substrings are looked up among the
sorted hashes of the vocabulary's pieces, and for every position the best piece
ending there is stored as a back pointer.

For a unigram model the best piece is the one with the highest total score.
For a byte-pair model the search finds the sequence that the merge rules give:
merging leaves a boundary between two pieces alone or not whatever surrounds
them, so a piece may follow another exactly if no merge across their boundary
would have come first (:meth:`Vocabulary.may_follow`), and one sequence
remains.  Characters outside the vocabulary become byte pieces.

Texts without spaces are cut first, between characters that no piece in the
text spans, so that they are searched as short words too.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from fleetlens.llm.storage import corpus_table

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo(np.int64).max
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 10_000
LONG_WORD = 200
CHARS_AT_ONCE = 1_000_000


def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length from 1 up, the hashes of all substrings of the rows of ``codes``, by start."""
    found = [codes + np.uint64(1)]
    for n in range(2, min(longest, codes.shape[1]) + 1):
        found.append(found[-1][:, :-1] * BASE + codes[:, n - 1:] + np.uint64(1))
    return found


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1).astype(np.uint64)


class Vocabulary:
    """The pieces of a model in the form that the search needs; small enough to go with a task."""

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], byte_ids: list[int] | None,
                 unknown_id: int = 0, merges: bool = True):
        ids = [i for i, ok in enumerate(normal) if ok and pieces[i]]
        self.pieces, self.normal, self.byte_ids, self.unknown_id = pieces, normal, byte_ids, unknown_id
        self.merges, self.scores = merges, np.array(scores)
        self.longest = max((len(pieces[i]) for i in ids), default=1)
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in ids):
            raise ValueError("pieces that span words or lines are not supported")
        self.keys, self.key_ids = [], []
        for n in range(1, self.longest + 1):
            of_length = [i for i in ids if len(pieces[i]) == n]
            keys = _hashes(_code_points([pieces[i] for i in of_length]), n)[n - 1][:, 0] if of_length else np.array([], np.uint64)
            order = np.argsort(keys)
            self.keys.append(keys[order])
            self.key_ids.append(np.array(of_length, dtype=np.int64)[order])
        # Space pieces of equal score are merged from the left, so a long run starts with its longest pieces.
        runs = {len(pieces[i]): scores[i] for i in ids if len(pieces[i]) > 1 and not pieces[i].strip(SPACE)}
        cut = f"{SPACE}{{{max(runs)}}}(?={SPACE})|" if merges and len(set(runs.values())) == 1 else ""
        self.word = re.compile(f"{cut}{SPACE}*[^{SPACE}\n]+|\n[^{SPACE}\n]*|{SPACE}+")
        if merges:
            self._derive(ids)

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """Reads a serialized model whose normalisation leaves texts as they are."""
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = [p.type for p in proto.pieces]
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces \
                or not proto.normalizer_spec.add_dummy_prefix or 4 in kinds:
            raise ValueError("models that rewrite texts, add no leading space or hold user-defined pieces are not supported")
        by_byte = [i for i, k in enumerate(kinds) if k == 6]
        return cls([p.piece for p in proto.pieces], [p.score for p in proto.pieces], [k == 1 for k in kinds],
                   by_byte if len(by_byte) == 256 else None, kinds.index(2), proto.trainer_spec.model_type == 2)

    def _derive(self, ids: list[int]) -> None:
        """For each piece, which parts stand at its two ends while it is merged, and during which time.

        Times are the ranks of merges, times three; a merge left of another with the same rank comes first.
        """
        by_text = {self.pieces[i]: i for i in ids}
        self.rank = np.full(len(self.pieces), -1, dtype=np.int64)
        self.rank[ids] = np.unique(-self.scores[ids], return_inverse=True)[1]
        pairs = {(by_text[t[:k]], by_text[t[k:]]): i for t, i in by_text.items() for k in range(1, len(t))
                 if t[:k] in by_text and t[k:] in by_text}
        codes = np.array([a * len(self.pieces) + b for a, b in pairs], dtype=np.int64)
        order = np.argsort(codes)
        self.pair_codes, self.pair_rank = codes[order], self.rank[np.array(list(pairs.values()), dtype=np.int64)][order]
        left, right = [[] for _ in self.pieces], [[] for _ in self.pieces]
        self.reachable = np.zeros(len(self.pieces), dtype=bool)
        for i in ids:
            parts, now = [by_text.get(c, -1) for c in self.pieces[i]], -1
            edges = {0: [[parts[0], -1, NEVER]], -1: [[parts[-1], -1, NEVER]]}
            while len(parts) > 1:
                best = min(((self.rank[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in pairs), default=None)
                if best is None:
                    break
                now = max(now, int(best[0]))
                parts[best[1]:best[1] + 2] = [pairs[parts[best[1]], parts[best[1] + 1]]]
                for end, seen in edges.items():
                    if seen[-1][0] != parts[end]:
                        seen[-1][2] = now
                        seen.append([parts[end], now, NEVER])
            self.reachable[i] = len(parts) == 1
            left[i], right[i] = edges[0], edges[-1]
        self.left_edge, self.right_edge = self._flat(left, 2), self._flat(right, 0)

    @staticmethod
    def _flat(edges: list[list], shift: int) -> tuple[np.ndarray, ...]:
        """Start and number of each piece's entries, then the entries' parts, births and deaths."""
        sizes = np.array([len(e) for e in edges])
        rows = np.array([(part, -1 if birth < 0 else 3 * birth + shift, NEVER if death == NEVER else 3 * death + shift)
                         for edge in edges for part, birth, death in edge], dtype=np.int64).reshape(-1, 3)
        return np.cumsum(sizes) - sizes, sizes, *rows.T.copy()

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging would leave the boundary between two pieces alone; -1 is a character of no piece."""
        fine = np.ones(len(first), dtype=bool)
        known = np.flatnonzero((first >= 0) & (second >= 0))
        start_a, size_a, part_a, born_a, gone_a = self.right_edge
        start_b, size_b, part_b, born_b, gone_b = self.left_edge
        p, q = first[known], second[known]
        sizes = size_a[p] * size_b[q]
        pair = np.repeat(np.arange(len(known)), sizes)
        step = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a, b = start_a[p][pair] + step // size_b[q][pair], start_b[q][pair] + step % size_b[q][pair]
        code = np.where((part_a[a] >= 0) & (part_b[b] >= 0), part_a[a] * len(self.pieces) + part_b[b], -1)
        spot = np.minimum(np.searchsorted(self.pair_codes, code), len(self.pair_codes) - 1)
        born, gone = np.maximum(born_a[a], born_b[b]), np.minimum(gone_a[a], gone_b[b])
        merged = (self.pair_codes[spot] == code) & (born < gone) & (3 * self.pair_rank[spot] + 1 < gone)
        fine[known[pair[merged]]] = False
        return fine

    def _search(self, words: list[str]) -> list[bytes]:
        """Piece ids of words of one length, each as bytes of 32-bit integers."""
        codes = _code_points(words)
        count, length = codes.shape
        found = []
        for n, hashes in enumerate(_hashes(codes, self.longest)):
            spot = np.minimum(np.searchsorted(self.keys[n], hashes), len(self.keys[n]) - 1)
            found.append(np.where(self.keys[n][spot] == hashes, self.key_ids[n][spot], -1) if len(self.keys[n]) else np.full(hashes.shape, -1))
        best = np.full((count, length + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((count, length + 1), -1, dtype=np.int64)
        back = np.zeros((count, length + 1), dtype=np.int64)
        floor = self.scores[np.array(self.normal)].min(initial=0) - 10
        for end in range(1, length + 1):
            sizes = range(1, min(self.longest, end) + 1)
            candidates = np.stack([found[n - 1][:, end - n] for n in sizes])
            n, at = np.nonzero((candidates >= 0) & (best[:, end - np.array(sizes)].T > -np.inf))
            piece, n = candidates[n, at], n + 1
            if self.merges:
                pairs, which = np.unique((last[at, end - n] + 1) * len(self.pieces) + piece, return_inverse=True)
                fine = self.reachable[pairs % len(self.pieces)] & self.may_follow(pairs // len(self.pieces) - 1, pairs % len(self.pieces))
                piece, n, at = piece[fine[which]], n[fine[which]], at[fine[which]]
                total = np.zeros(len(at))
            else:
                total = best[at, end - n] + self.scores[piece]
                order = np.argsort(total, kind="stable")  # of several values for one word the last, largest one stays
                piece, n, at, total = piece[order], n[order], at[order], total[order]
            best[at, end], last[at, end], back[at, end] = total, piece, n
            missing = np.flatnonzero((found[0][:, end - 1] < 0) & (best[:, end] == -np.inf))
            best[missing, end], last[missing, end], back[missing, end] = best[missing, end - 1] + floor * (not self.merges), -1, 1
        return self._traced(words, last, back)

    def _segments(self, word: str) -> list[str]:
        """A long word, cut wherever no piece that occurs in it lies on both sides."""
        spans = np.zeros(len(word) + 1, dtype=np.int32)  # pieces that begin to cover a cut, less those that end
        for at in range(0, len(word), CHARS_AT_ONCE):
            codes = _code_points([word[at:at + CHARS_AT_ONCE + self.longest]])
            for n, hashes in enumerate(_hashes(codes, self.longest), start=1):
                keys, hashes = self.keys[n - 1], hashes[0, :CHARS_AT_ONCE]
                if n == 1:  # neighbours of no piece may share one unknown piece
                    unknown = ~np.isin(hashes, keys)
                    starts, n = at + np.flatnonzero(unknown), 2
                    starts = starts[starts < len(word) - 1]
                else:
                    starts = at + np.flatnonzero(np.isin(hashes, keys))
                spans[starts + 1] += 1
                spans[starts + n] -= 1
        cuts = [0, *(np.flatnonzero(np.cumsum(spans[1:-1]) == 0) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _search_long(self, word: str) -> bytes:
        """The search of :meth:`_search` for one long word, such as a run of one letter; tests each pair of pieces once."""
        if not hasattr(self, "id_of"):
            self.id_of = {p: i for i, (p, ok) in enumerate(zip(self.pieces, self.normal)) if ok and (not self.merges or self.reachable[i])}
            self.known_pairs: dict[tuple[int, int], bool] = {}
        floor = self.scores[np.array(self.normal)].min(initial=0) - 10
        best, last, back = [0.0], [-1], [0]
        for end in range(1, len(word) + 1):
            top, piece, size = -np.inf, -1, 1
            for n in range(1, min(self.longest, end) + 1):
                found = self.id_of.get(word[end - n:end])
                if found is None or best[end - n] == -np.inf:
                    continue
                if self.merges:
                    pair = last[end - n], found
                    if pair not in self.known_pairs:
                        self.known_pairs[pair] = bool(self.may_follow(np.array(pair[:1]), np.array(pair[1:]))[0])
                    total = 0.0 if self.known_pairs[pair] else -np.inf
                else:
                    total = best[end - n] + self.scores[found]
                if total > -np.inf and total >= top:
                    top, piece, size = total, found, n
            if top == -np.inf and word[end - 1] not in self.id_of:
                top = best[end - 1] + floor * (not self.merges)
            best.append(top)
            last.append(piece)
            back.append(size)
        ids, end = [], len(word)
        while end > 0:
            ids.append(last[end])
            end -= back[end]
        return self._spelled(word, ids[::-1])

    def _traced(self, words: list[str], last: np.ndarray, back: np.ndarray) -> list[bytes]:
        """Follows the back pointers of all words at once, from the end."""
        row, end, steps = np.arange(len(words)), np.full(len(words), back.shape[1] - 1), []
        while (end > 0).any():
            steps.append(np.where(end > 0, last[row, end], -2))
            end = end - np.where(end > 0, back[row, end], 0)
        ids = np.stack(steps[::-1], axis=1).astype("<i4")
        sizes = (ids != -2).sum(axis=1)
        out = [ids[i, -n:].tobytes() for i, n in enumerate(sizes.tolist())]
        for i in np.flatnonzero((ids == -1).any(axis=1)):
            out[i] = self._spelled(words[i], ids[i, -sizes[i]:].tolist())
        return out

    def _spelled(self, word: str, ids: list[int]) -> bytes:
        """Fills in characters of no piece: their bytes, or one unknown piece for a run of them."""
        full: list[int] = []
        at = 0
        for piece in ids:
            if piece >= 0:
                full.append(piece)
            elif self.byte_ids:
                full += [self.byte_ids[b] for b in word[at].encode()]
            elif not full or full[-1] != self.unknown_id:
                full.append(self.unknown_id)
            at += len(self.pieces[piece]) if piece >= 0 else 1
        return np.array(full, dtype="<i4").tobytes()

    def words_of(self, text: str | None) -> list[str]:
        """The words of a text: with a line break in front if one precedes, else without the one space that does."""
        if not text:
            return []
        if text[0] == " " or "  " in text or " \n" in text or SPACE in text:
            found = self.word.findall(SPACE + text.replace(" ", SPACE))
            return [w[1:] if w[0] == SPACE and w[1:2] not in ("", SPACE) else w for w in found]
        return text.replace("\n", " \n").split(" ")

    def _encoded(self, marked: dict[str, str]) -> dict[str, bytes]:
        """Piece ids of each value, by key; values of one length are searched together."""
        by_length: dict[int, list[str]] = {}
        for word, surface in marked.items():
            by_length.setdefault(len(surface), []).append(word)
        return {word: ids for length, group in by_length.items() for k in range(0, len(group), WORDS_AT_ONCE)
                for word, ids in zip(group[k:k + WORDS_AT_ONCE], self._searched([marked[w] for w in group[k:k + WORDS_AT_ONCE]], length))}

    def _searched(self, surfaces: list[str], length: int) -> list[bytes]:
        return self._search(surfaces) if length <= LONG_WORD else [self._search_long(s) for s in surfaces]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Piece ids of each word, as bytes of 32-bit integers."""
        marked = {word: word if word[:1] in ("\n", SPACE) else SPACE + word for word in words}
        cut = {word: self._segments(marked.pop(word)) for word in [w for w in marked if len(w) >= LONG_WORD]}
        found = self._encoded(marked)
        if cut:
            ids = self._encoded({s: s for segments in cut.values() for s in segments})
            found.update({word: b"".join(map(ids.__getitem__, segments)) for word, segments in cut.items()})
        return found

    def encode(self, texts: Iterable[str | None], cache: dict[str, bytes] | None = None) -> list[np.ndarray]:
        """Piece ids of each whole text; none for an empty text or NULL."""
        cache = {} if cache is None else cache
        split = [self.words_of(text) for text in texts]
        cache.update(self.encode_words({w for words in split for w in words if w not in cache}))
        out = [np.frombuffer(b"".join(map(cache.__getitem__, words)), dtype="<i4") for words in split]
        if len(cache) > CACHED_WORDS:
            cache.clear()
        return out

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of a sequence of piece ids; NULL stays NULL."""
        if ids is None:
            return None
        if not hasattr(self, "bytes_of"):
            self.bytes_of = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(self.pieces, self.normal)]
            for value, i in enumerate(self.byte_ids or []):
                self.bytes_of[i] = bytes([value])
        text = b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return Vocabulary.from_model(file.read())


def tokenize(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``round_trip`` in place of any columns of these names.

    ``round_trip`` tells whether decoding the ids gives the text back.  It does
    for every text but those that hold the model's own space mark, which comes
    back as a space; NULL counts as an empty text.
    """
    docs = docs.drop("token_ids", "n_tokens", "round_trip")
    position = docs.columns.index(text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = part.column(position).to_pylist()
                ids = vocabulary.encode(texts, cache)
                same = [vocabulary.decode(i) == (t or "") for i, t in zip(ids, texts)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype("i4")
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(np.diff(offsets)), pa.array(same)],
                                                 [*part.schema.names, "token_ids", "n_tokens", "round_trip"])

    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", IntegerType()), StructField("round_trip", BooleanType())])
    return docs.mapInArrow(encode, schema)


def run_tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every whole document, with a check that they decode to its text."""
    docs = corpus_table(spark, root, "documents", "doc_id", "text")
    return tokenize(docs, load_vocabulary()).select("doc_id", "n_tokens", "round_trip", "token_ids")
