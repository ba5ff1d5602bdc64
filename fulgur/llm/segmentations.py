"""The best segmentations of texts into pieces of a SentencePiece vocabulary.

No piece has a space after another character, so a text can be cut before each run of
spaces, and its lattice is a row of lattices of words with the spaces before them.
In each of them forward Viterbi scores tell the best way to every place. Walking
back from the word's end, they are an exact estimate of what is still to come, so an
A-star search meets the segmentations in order of their scores and visits little
else. The best segmentations of a text differ from the very best only in the few
words with the closest second choice; the search runs for those words alone, and
once more over their choices.

The supported vocabularies rank pieces by frequency and hold no probabilities. By
Zipf's law, minus the logarithm of its rank stands in for a piece's log probability.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.llm.tables import read, whole_text
from fulgur.llm.tokens import tokenizer_file
from fulgur.llm.words import pieces

#: Segmentations returned for each text.
BEST = 3
#: Bytes in which a worker remembers the best segmentations of words, and what a word takes beside its letters and ids, about.
CACHE_BYTES, WORD_BYTES = 100_000_000, 170
SPACE = "▁"
#: Multiplier of the hash over a piece's characters.
STEP = 0x100000001B3
#: Longer words are searched one by one instead of in bulk.
LONG_WORD = 40
_WORD = re.compile(" +[^ ]*")


class Lattice:
    """Scores and ids of the pieces of a vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = 1
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == normal and SPACE not in p.piece.lstrip(SPACE)}
        self.bytes = {int(p.piece[3:5], 16): k for k, p in enumerate(model.pieces) if p.type == 6}
        top = max(p.score for p in model.pieces if p.type == normal)
        self.scores = np.array([-np.log(top - p.score + 2) if p.type == normal else 0 for p in model.pieces])
        self.sizes = [len(p.piece) for p in model.pieces]
        self.longest = max(map(len, self.ids))
        #: Score of a character that no piece holds; its UTF-8 bytes stand for it.
        self.odd = float(self.scores.min()) - 10
        self.text_of = np.array([bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace(SPACE, " ").encode()
                                 for p in model.pieces], object)
        self._table()

    def edges(self, word: str, end: int) -> Iterator[tuple[int, float]]:
        """Begin and score of the pieces that end at a place of a word."""
        single = False
        for begin in range(max(0, end - self.longest), end):
            piece = self.ids.get(word[begin:end])
            if piece is not None:
                single |= begin == end - 1
                yield begin, float(self.scores[piece])
        if not single:
            yield end - 1, self.odd

    def forward(self, word: str) -> list[float]:
        """Score of the best way to each place of a word."""
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[begin] + score for begin, score in self.edges(word, end)))
        return best

    def search(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations: score and the places where their pieces begin."""
        ahead, out = self.forward(word), []
        heap = [(-ahead[-1], 0, len(word), 0.0, None)]
        count, visits = 0, [0] * (len(word) + 1)
        while heap and len(out) < n:
            total, _, at, behind, path = heapq.heappop(heap)
            visits[at] += 1
            if visits[at] > n:  # n better ways from here to the end are known
                continue
            if at == 0:
                begins = []
                while path:
                    begins.append(path[0])
                    path = path[1]
                out.append((-total, begins))
                continue
            for begin, score in self.edges(word, at):
                count += 1
                heapq.heappush(heap, (-(behind + score + ahead[begin]), count, begin, behind + score, (begin, path)))
        return out

    def encode(self, word: str, begins: list[int]) -> bytes:
        """Packed ids of the pieces that begin at these places."""
        out: list[int] = []
        for begin, end in zip(begins, [*begins[1:], len(word)]):
            piece = self.ids.get(word[begin:end])
            out.extend([piece] if piece is not None else [self.bytes[b] for b in word[begin:end].encode()])
        return np.array(out, "<u2").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        return b"".join(self.text_of[ids].tolist()).decode("utf-8", "replace")[1:]

    def _spelt(self, word: str, ids: bytes) -> bytes:
        """Puts the bytes of characters that no piece holds into ids that have 65535 in their place."""
        out, at = [], 0
        for piece in np.frombuffer(ids, "<u2").tolist():
            odd = piece == 0xFFFF
            out.extend([self.bytes[b] for b in word[at].encode()] if odd else [piece])
            at += 1 if odd else self.sizes[piece]
        return np.array(out, "<u2").tobytes()

    # Many short words at once.

    def _table(self) -> None:
        """Pieces by a hash of their characters, and marks that tell most other strings at once."""
        hashes = np.zeros(len(self.ids), np.uint64)
        for k, piece in enumerate(self.ids):
            h = 0
            for c in piece:
                h = (h * STEP + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
            hashes[k] = h
        order = np.argsort(hashes)
        self.known, self.known_ids = hashes[order], np.array(list(self.ids.values()), np.int32)[order]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self._mark(hashes)] = True

    @staticmethod
    def _mark(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).view(np.int64)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their ids."""
        at = np.flatnonzero(self.marks[self._mark(hashes)])
        place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
        same = self.known[place] == hashes[at]
        return at[same], self.known_ids[place[same]]

    def viterbi(self, words: list[str]) -> Iterator[tuple[str, float, float, bytes]]:
        """For words of at most LONG_WORD characters: best score, distance to the second best, and ids of the best."""
        words = sorted(words, key=len, reverse=True)
        sizes = np.array([len(w) for w in words])
        chars = np.array(words, f"<U{sizes[0]}").view(np.uint32).reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1)
        best, second = (np.full((sizes[0] + 1, len(words)), -np.inf) for _ in range(2))
        came, piece = (np.zeros((sizes[0] + 1, len(words)), np.int32) for _ in range(2))
        best[0] = 0
        for begin in range(sizes[0]):
            hashes = np.zeros(len(words), np.uint64)
            for end in range(begin + 1, min(begin + self.longest, sizes[0]) + 1):
                n = int(np.searchsorted(-sizes, -end, side="right"))  # words that reach so far
                hashes = hashes[:n] * np.uint64(STEP) + chars[end - 1, :n]
                at, found = self._find(hashes)
                score = self.scores[found]
                if end == begin + 1:  # every character can stand alone
                    alone, at = (at, found, score), np.arange(n)
                    found, score = np.full(n, -1, np.int32), np.full(n, self.odd)
                    found[alone[0]], score[alone[0]] = alone[1:]
                way, top = best[begin, at] + score, best[end, at]
                second[end, at] = np.maximum(np.minimum(top, way), np.maximum(second[end, at], second[begin, at] + score))
                better = way > top
                best[end, at[better]], came[end, at[better]], piece[end, at[better]] = way[better], begin, found[better]
        rows = np.arange(len(words))
        ways, at, odd = [], sizes.copy(), np.zeros(len(words), bool)
        while at.any():
            ways.append(np.where(at > 0, piece[at, rows], -2))
            odd |= ways[-1] == -1
            at = came[at, rows]
        ways = np.array(ways[::-1]).T
        lengths = (ways != -2).sum(axis=1)
        data, ends = ways[ways != -2].astype("<u2").tobytes(), (np.cumsum(lengths) * 2).tolist()
        total, gap, begin = best[sizes, rows], best[sizes, rows] - second[sizes, rows], 0
        for word, score, to_next, end, other in zip(words, total.tolist(), gap.tolist(), ends, odd.tolist()):
            yield word, score, to_next, self._spelt(word, data[begin:end]) if other else data[begin:end]
            begin = end


def words_in(text: str) -> list[str]:
    """The words of a text, each with all spaces before it; a text begins with one more."""
    return _WORD.findall(" " + text)


def _longer(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, or a copy with room for ``size`` numbers."""
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size - len(array), len(array) // 2), array.dtype)])


class Segmenter:
    """Finds the ``n`` best segmentations of texts."""

    def __init__(self, lattice: Lattice, n: int):
        self.lattice, self.n = lattice, n
        self.places: dict[str, int] = {}
        self.scores, self.gaps = np.zeros(1 << 16), np.zeros(1 << 16)
        #: Best ids of all known words, one after another, and where those of each word begin.
        self.ids, self.begins, self.taken = np.zeros(1 << 18, "<u2"), np.zeros(1 << 16, np.int64), 0
        self.search = functools.lru_cache(20_000)(self._search)

    def _search(self, word: str) -> list[tuple[float, bytes]]:
        word = word.replace(" ", SPACE)
        return [(score, self.lattice.encode(word, begins)) for score, begins in self.lattice.search(word, self.n)]

    def learn(self, texts: list[str]) -> None:
        """Finds the best segmentation of the words that are new in some texts, many at once."""
        words = {w for text in texts for w in words_in(text)}
        if self.taken > CACHE_BYTES:
            self.places, self.taken = {}, 0
            self.search.cache_clear()
        words = [w for w in words if w not in self.places]
        short, rows = [w.replace(" ", SPACE) for w in words if len(w) <= LONG_WORD], []
        for at in range(0, len(short), 10_000):
            rows.extend(self.lattice.viterbi(short[at:at + 10_000]))
        for word in words:
            if len(word) > LONG_WORD:
                found = self.search(word) if self.n > 1 else self.lattice.search(word.replace(" ", SPACE), 2)
                gap = found[0][0] - found[1][0] if len(found) > 1 else np.inf
                rows.append((word, found[0][0], gap, self.search(word)[0][1]))
        if not rows:
            return
        names, scores, gaps, best = zip(*rows)
        first, last = len(self.places), len(self.places) + len(rows)
        self.scores, self.gaps, self.begins = (_longer(x, last + 1) for x in (self.scores, self.gaps, self.begins))
        self.scores[first:last], self.gaps[first:last] = scores, gaps
        self.begins[first + 1:last + 1] = self.begins[first] + np.cumsum([len(x) // 2 for x in best])
        self.ids = _longer(self.ids, int(self.begins[last]))
        self.ids[self.begins[first]:self.begins[last]] = np.frombuffer(b"".join(best), "<u2")
        self.places.update(zip((w.replace(SPACE, " ") for w in names), range(first, last)))
        self.taken += len(rows) * WORD_BYTES + sum(map(len, names)) + sum(map(len, best))

    def segment(self, text: str) -> list[tuple[float, bytes]]:
        """Scores and ids (16 bits each) of the best segmentations of a text that was learnt, best first."""
        words = words_in(text)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        gaps, begins = self.gaps[places], self.begins[places]
        sizes = self.begins[places + 1] - begins
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()
        n = self.n - 1
        close = np.argpartition(gaps, n)[:n] if len(gaps) > n else np.arange(len(gaps))
        options = [(k, self.search(words[k])) for k in sorted(close.tolist()) if gaps[k] < np.inf]
        total, out = float(self.scores[places].sum()), []
        for loss, changed in self._combine(options):
            parts, at = [], 0
            for k, found in options:  # of equally good ways, the search may put another one first than the bulk method did
                parts += [ids[at:2 * int(ends[k] - sizes[k])], changed.get(k, found[0][1])]
                at = 2 * int(ends[k])
            out.append((total - loss, b"".join([*parts, ids[at:]])))
        return out

    def _combine(self, options: list) -> list[tuple[float, dict[int, bytes]]]:
        """What the best sets of choices lose against the very best, and the words that differ from it."""
        heap, out = [(0.0, (0,) * len(options), 0)], []
        while heap and len(out) < self.n:
            loss, chosen, first = heapq.heappop(heap)
            out.append((loss, {k: found[c][1] for (k, found), c in zip(options, chosen) if c}))
            for at in range(first, len(options)):  # each set of choices is reached in one way
                found, c = options[at][1], chosen[at] + 1
                if c < len(found):
                    more = loss + found[c - 1][0] - found[c][0]
                    heapq.heappush(heap, (more, chosen[:at] + (c,) + chosen[at + 1:], at))
        return out


@functools.lru_cache(maxsize=2)
def segmenter(path: str, n: int) -> Segmenter:
    """The worker's segmenter of a vocabulary file."""
    return Segmenter(Lattice(path), n)


def best_segmentations(docs: DataFrame, vocabulary: str, n: int = BEST) -> DataFrame:
    """The ``n`` best ways to cut each whole text into pieces, one row each.

    Returns doc_id, rank (from 0), score and ids (little-endian, unsigned, 16 bits).
    Short texts may have fewer. Ties keep an order that depends on the text alone. The
    character U+2581 is read as a space, which it stands for in the vocabulary. Null
    texts count as empty; an empty text is a single space piece. Rows without a doc_id
    and repeated rows are segmented like others. An empty table gives no rows, and only
    doc_id and text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = segmenter(vocabulary, n)
        for batch in pieces(batches):
            texts = [text.replace(SPACE, " ") for text in batch["text"].to_pylist()]
            tool.learn(texts)
            found = [tool.segment(text) for text in texts]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(rows)), pa.array([k for x in found for k in range(len(x))], pa.int32()),
                pa.array([y[0] for x in found for y in x]), pa.array([y[1] for x in found for y in x])],
                ["doc_id", "rank", "score", "ids"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        run, "doc_id bigint, rank int, score double, ids binary")


def decoded(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Adds ``text``, decoded from the ``ids`` of each row; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = segmenter(vocabulary, BEST).lattice
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [None if x is None else tool.decode(np.frombuffer(x, "<u2")) for x in batch["ids"].to_pylist()]
                yield batch.append_column("text", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, rows.withColumn("text", F.lit("")).schema)


def document_segmentations(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Score, number of pieces and checksums of the ids and of the decoded text, for the best segmentations of every document."""
    vocabulary = vocabulary or tokenizer_file("piece_bpe_32k.model")
    rows = decoded(best_segmentations(read(spark, folder, "documents"), vocabulary), vocabulary)
    return rows.select("doc_id", "rank", "score", (F.length("ids") / 2).cast("long").alias("n_ids"),
                       F.crc32("ids").alias("ids_crc32"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
