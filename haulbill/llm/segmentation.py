"""Sampled SentencePiece segmentations, without replacement, and decoding.

A text can be cut into a model's pieces in many ways. For subword regularisation
each text is given several distinct segmentations, drawn in proportion to their
probability without replacement (Gumbel top-k): every segmentation gets its log
probability plus Gumbel noise, and the greatest ones win. An A* search finds them
without listing all: a node of the lattice knows the greatest noisy value below
it, the search follows the best one to its end, and the siblings it passes by
stay on the frontier with values drawn below their parent's.

``log_inclusion`` is the log probability that a segmentation makes the cut, as
needed to weight the samples; the greatest value that missed it sets the bar.

Unigram models bring the log probabilities of their pieces. BPE models only rank
them, and get probabilities that fall with the rank by Zipf's law. Characters
that the model lacks are written as byte pieces. The model's text normalisation
must be the identity, with a space put before the text; then decoding returns
the exact text.

Draws are seeded by the row's key, so a lost task gives the same result again.
Rows with the same key and text get the same samples. A text with fewer ways to
be cut gives fewer rows; NULL and empty texts have one, without pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Probabilities are whole multiples of 1 / GRID, which keeps every draw exact.
GRID = 1 << 24
#: So are log probabilities of 1 / LOG_GRID, so that their sums don't depend on what is summed with them.
LOG_GRID = 1 << 26
CHUNK_CHARS, KEPT_STATES = 2_000_000, 2_000_000
ROW_TYPE = "doc_id long, sample int, ids binary, log_prob double, log_inclusion double, exact boolean"


class Model:
    """A model's pieces, with log probabilities and ready for lookup by hash."""

    def __init__(self, proto: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size = pieces.vocab_size()
        usable = [i for i in range(self.size) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
        scores = np.array([pieces.get_score(i) for i in usable])
        if (scores == np.floor(scores)).all():
            scores = -np.log(2 + np.minimum(-scores, self.size))
        self.fallback = scores.min() - math.log(self.size)
        text = [pieces.id_to_piece(i) for i in range(self.size)]
        self.bytes = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.written = [t.encode() for t in text]
        for b, i in enumerate(self.bytes):
            self.written[i] = bytes([b])
        self.spelled = pa.array(self.written, pa.large_binary())
        by_length: dict[int, dict[int, tuple[int, float]]] = {}
        for i, score in zip(usable, scores.tolist(), strict=True):
            value = 0
            for n, c in enumerate(text[i], 1):
                value = (value * int(FACTOR) + ord(c)) % 2**64
                by_length.setdefault(n, {}).setdefault(value, (-1, 0.0))
            by_length[len(text[i])][value] = (i, score)
        #: By length: sorted hashes of the pieces' beginnings, with id and log probability of those that are pieces.
        self.tables = []
        for _, found in sorted(by_length.items()):
            keys = np.array(sorted(found), np.uint64)
            ids, log_p = zip(*map(found.__getitem__, keys.tolist()), strict=True)
            self.tables.append((keys, np.array(ids), np.array(log_p)))

    def matches(self, chars: np.ndarray, room: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that begins ``at`` some places of ``chars``, long ones first: position, length, id and log probability.

        ``room`` has the characters left in the word at each position.
        """
        found, hashes = [], np.zeros(len(at), np.uint64)
        for n, (keys, ids, scores) in enumerate(self.tables, 1):
            hashes = hashes * FACTOR + chars[at + n - 1]
            slot = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            begun = keys[slot] == hashes
            piece = np.flatnonzero(begun & (ids[slot] >= 0))
            found.append((at[piece], np.full(len(piece), n), ids[slot[piece]], scores[slot[piece]]))
            if n == 1:
                lacking = np.delete(at, piece)
                found.append((lacking, np.ones(len(lacking), int), self.size + chars[lacking].astype(int), np.full(len(lacking), self.fallback)))
            on = np.flatnonzero(begun & (room[at] > n))
            at, hashes = at[on], hashes[on]
        return tuple(map(np.concatenate, zip(*found[::-1], strict=True)))


FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Odd numbers that keep the draws of steps, words and rounds apart.
STEP, WORD, ROUND, ONE = (np.uint64(n) for n in (0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 1))


def _order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of whole numbers below 2**32, by halves, which NumPy sorts in linear time."""
    low = np.argsort(numbers.astype(np.uint16), kind="stable")
    return low[np.argsort((numbers >> 16).astype(np.uint16)[low], kind="stable")]


def _same_rests(chars: np.ndarray, room: np.ndarray) -> np.ndarray:
    """For each position, the first one from which a word goes on to its end in the same way."""
    at = np.arange(len(chars))
    powers = np.cumprod(np.full(len(chars), FACTOR))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((chars + ONE) * powers)))
    codes = pa.array((sums[at + room] - sums[:-1]) * powers[::-1]).dictionary_encode().indices.to_numpy()
    first = np.empty(len(chars), np.int64)
    first[codes[::-1]] = at[::-1]
    first = first[codes]
    # Equal hashes are not trusted: the characters must be equal, and so must what follows them.
    after = np.append(first[1:], 0)
    same = (chars == chars[first]) & (room == room[first]) & ((room == 1) | (after == after[first]))
    return first if same.all() else at


def _uniform(keys: np.ndarray) -> np.ndarray:
    """A number in (0, 1) for each 64-bit key, an odd multiple of half a grid step."""
    keys = (keys ^ (keys >> np.uint64(32))) * FACTOR
    keys = (keys ^ (keys >> np.uint64(29))) * FACTOR
    return ((keys >> np.uint64(40)) + 0.5) / GRID


def _noise(keys: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(keys)))


class Paths:
    """One segmentation of each text, and the siblings that the search passed on its way.

    Arrays hold all texts one after the other, text ``d`` from ``bounds[d]`` on: the options
    taken, their words, the log probability ``before`` each, and the noisy value of what lies
    ``beside`` it.
    """

    def __init__(self, lattice: Lattice, word: np.ndarray, option: np.ndarray, sizes: np.ndarray, new: np.ndarray, values: np.ndarray, keys: np.ndarray) -> None:
        self.word, self.option = word, option
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        text, taken = np.repeat(np.arange(len(sizes)), sizes), lattice.log_p[option]
        whole = np.concatenate(([0.0], np.cumsum(taken)))
        self.log_p = np.diff(whole[self.bounds])
        self.before = whole[:-1] - whole[self.bounds[:-1]][text]
        rest, place = 1.0 - lattice.share[option], np.arange(len(option)) - self.bounds[text]
        open_ = np.flatnonzero((rest > 0) & (place >= new[text]))
        free = self.before[open_] + np.log(rest[open_]) + _noise(keys[text[open_]] + place[open_].astype(np.uint64) * STEP)
        self.beside = np.full(len(option), -np.inf)
        self.beside[open_] = -np.logaddexp(-values[text[open_]], -free)

    def best(self, text: int) -> float:
        """The greatest value beside a text's path."""
        low, high = self.bounds[text], self.bounds[text + 1]
        return float(self.beside[low:high].max()) if low < high else -math.inf


class Lattice:
    """All segmentations of the words seen so far, as states with options.

    A state is the rest of a word; words learned together share it if they end alike.
    An option is a piece that it can go on with: its share of the state's probability,
    the piece and the state that follows (-1: the word ends). Pieces from the model's
    size on are characters written as bytes.
    Words stay for later texts until there are ``KEPT_STATES`` states; draws don't depend on it.
    """

    def __init__(self, model: Model) -> None:
        self.model, self.states = model, {}
        self.first, self.next, self.piece = np.zeros(1, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.edge, self.log_p, self.share = np.zeros(0), np.zeros(0), np.zeros(0, np.float32)

    def find(self, words: list[str]) -> np.ndarray:
        """The states of ``words``, which are learned where they are new."""
        found = np.fromiter(map(self.states.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(found < 0)
        new = list({words[i]: None for i in unknown.tolist()})
        if len(self.first) + sum(map(len, new)) > KEPT_STATES and self.states:
            self.__init__(self.model)
            return self.find(words)
        if new:
            self._add(new)
            found[unknown] = [self.states[words[i]] for i in unknown.tolist()]
        return found

    def _add(self, words: list[str]) -> None:
        """New states are numbered by the length of the rest, so each follows those it leads to."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        room = np.repeat(ends, lengths) - np.arange(len(chars))
        same = _same_rests(chars, room)
        rests = np.flatnonzero(same == np.arange(len(chars)))
        rests = rests[_order(room[rests])]
        rank = np.empty(len(chars), np.int64)
        rank[rests] = np.arange(len(rests))
        rank = rank[same]
        at, size, piece, score = self.model.matches(chars, room, rests)
        by = _order(rank[at])
        at, size, piece, score = at[by], size[by], piece[by], score[by]
        state = rank[at]
        after = np.where(room[at] > size, rank[np.minimum(at + size, len(chars) - 1)], -1)
        first = np.concatenate(([0], np.cumsum(np.bincount(state))))
        mass, share = np.zeros(len(rests) + 1), np.zeros(len(at))
        stops = np.searchsorted(room[rests], np.arange(1, room.max() + 2))
        for low, high in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True):
            if low == high:
                continue
            a, b = first[low], first[high]
            starts = first[low:high] - a
            total = score[a:b] + mass[after[a:b]]
            top = np.maximum.reduceat(total, starts)
            weight = np.exp(total - top[state[a:b] - low])
            whole = np.add.reduceat(weight, starts)
            mass[low:high] = top + np.log(whole)
            share[a:b] = weight / whole[state[a:b] - low]
        grid = np.floor(share * GRID).astype(np.int64)
        grid[first[:-1]] += GRID - np.add.reduceat(grid, first[:-1])
        known, options = len(self.first) - 1, len(self.piece)
        self.states.update(zip(words, (known + rank[ends - lengths]).tolist(), strict=True))
        self.first = np.concatenate((self.first, options + first[1:]), dtype=np.int32)
        self.next = np.concatenate((self.next, np.where(after < 0, -1, known + after)), dtype=np.int32)
        self.piece = np.concatenate((self.piece, piece), dtype=np.int32)
        self.edge = np.concatenate((self.edge, known + np.cumsum(grid) / GRID))
        share = (grid / GRID).astype(np.float32)
        self.share = np.concatenate((self.share, share))
        with np.errstate(divide="ignore"):
            self.log_p = np.concatenate((self.log_p, np.round(np.log(share, dtype=float) * LOG_GRID) / LOG_GRID))

    def walk(self, states: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw every word to its end: the word and the option of each step, in order."""
        word, at, taken = np.arange(len(states)), states, []
        while len(at):
            option, drawn = self.first[at], at + _uniform(keys)
            behind = np.flatnonzero(self.edge[option] < drawn)
            while len(behind):
                option[behind] += 1
                behind = behind[self.edge[option[behind]] < drawn[behind]]
            taken.append((word, option))
            at = self.next[option]
            going = np.flatnonzero(at >= 0)
            word, at, keys = word[going], at[going], keys[going] + STEP
        sizes = np.zeros(len(states), np.int64)
        for n, (word, _) in enumerate(taken, 1):
            sizes[word] = n
        starts, options = np.cumsum(sizes) - sizes, np.empty(int(sizes.sum()), np.int64)
        for n, (word, option) in enumerate(taken):
            options[starts[word] + n] = option
        return np.repeat(np.arange(len(states)), sizes), options

    def top(self, states: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, k: int) -> tuple[list[tuple[np.ndarray, Paths]], np.ndarray]:
        """``k`` distinct segmentations of each text, and the bar that they passed.

        ``states`` are the words of all texts and ``sizes`` their number in each. A round
        gives one more segmentation to each text that has another: the texts' places, and paths.
        """
        ends = np.cumsum(sizes)
        texts, values = np.arange(len(sizes)), _noise(seeds)
        inner = np.arange(len(states)) - np.repeat(ends - sizes, sizes)
        word, option = self.walk(states, np.repeat(seeds, sizes) + (inner.astype(np.uint64) + ONE) * WORD)
        taken = np.bincount(np.repeat(texts, sizes)[word], minlength=len(sizes)) if len(word) else np.zeros(len(sizes), np.int64)
        rounds = [(texts, Paths(self, word, option, taken, np.zeros(len(sizes), np.int64), values, seeds + ROUND))]
        # For each text: its paths as (round, place there), and options already taken at a step of one.
        own: list[list[tuple[Paths, int]]] = [[(rounds[0][1], d)] for d in range(len(sizes))]
        passed: dict[tuple[int, int, int], list[int]] = {}
        for n in range(1, k):
            keys = seeds + np.array([2 * n], np.uint64) * ROUND
            going = [d for d in range(len(sizes)) if max(p.best(i) for p, i in own[d]) > -math.inf]
            split = [(d, *self._split(d, own[d], passed, keys[d : d + 1])) for d in going]
            if not split:
                break
            # The words after the split are drawn anew, and the one split too unless it ends there.
            later, heads = [], []
            for d, _, head_word, _, to in split:
                start = head_word[-1] + 1
                later.append(np.concatenate(([to], states[start : ends[d]])) if to >= 0 else states[start : ends[d]])
                heads.append(start - (to >= 0))
            counts = np.fromiter(map(len, later), np.int64, len(later))
            which = np.repeat(np.arange(len(later)), counts)
            texts = np.array(going)
            keys = keys[texts] + ROUND
            inner = np.arange(len(which)) - (np.cumsum(counts) - counts)[which]
            word, option = self.walk(np.concatenate(later).astype(np.int64), keys[which] + (inner.astype(np.uint64) + ONE) * WORD)
            bounds = np.searchsorted(which[word], np.arange(len(later) + 1)).tolist()
            word = inner[word] + np.array(heads)[which[word]]
            words, options = [], []
            for (_, _, head_word, head, _), a, b in zip(split, bounds[:-1], bounds[1:], strict=True):
                words += [head_word, word[a:b]]
                options += [head, option[a:b]]
            new = np.array([len(s[3]) for s in split])
            paths = Paths(self, np.concatenate(words), np.concatenate(options), new + np.diff(bounds), new, np.array([s[1] for s in split]), keys + STEP)
            rounds.append((texts, paths))
            for i, d in enumerate(texts.tolist()):
                own[d].append((paths, i))
        return rounds, np.array([max(p.best(i) for p, i in paths) for paths in own])

    def _split(self, text: int, paths: list[tuple[Paths, int]], passed: dict, key: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, int]:
        """Leave the frontier at its greatest value: that value, words and options up to the new one, and what follows it."""
        at = max(range(len(paths)), key=lambda i: paths[i][0].best(paths[i][1]))
        path, i = paths[at]
        low, high = path.bounds[i], path.bounds[i + 1]
        j = low + int(path.beside[low:high].argmax())
        value = float(path.beside[j])
        taken = passed.setdefault((text, at, int(j)), [int(path.option[j])])
        state = int(self.first.searchsorted(np.int32(path.option[j]), side="right")) - 1
        free = [o for o in range(*self.first[state : state + 2]) if o not in taken and self.share[o] > 0]
        shares = self.share[free].astype(float)
        draws = _uniform(key + np.arange(2, dtype=np.uint64) * STEP)
        chosen = free[int(np.searchsorted(np.cumsum(shares), draws[0] * shares.sum()).clip(0, len(free) - 1))]
        taken.append(chosen)
        if len(free) > 1:
            left = path.before[j] + math.log(shares.sum() - float(self.share[chosen])) - math.log(-math.log(draws[1]))
            path.beside[j] = -np.logaddexp(-value, -left)
        else:
            path.beside[j] = -np.inf
        return value, path.word[low : j + 1], np.append(path.option[low:j], chosen), int(self.next[chosen])


@lru_cache(maxsize=1)
def load_lattice(proto: bytes) -> Lattice:
    """The model and lattice of a worker, kept between its tasks."""
    return Lattice(Model(proto))


def _ids(pieces: np.ndarray, bounds: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids and the bounds of the texts in them, with characters that the model lacks as bytes."""
    spelled = np.flatnonzero(pieces >= model.size)
    if not len(spelled):
        return pieces.astype("<i4"), bounds
    written = [[model.bytes[b] for b in chr(c).encode()] for c in (pieces[spelled] - model.size).tolist()]
    lengths = np.ones(len(pieces), np.int64)
    lengths[spelled] = list(map(len, written))
    ids = np.repeat(pieces, lengths)
    ids[np.repeat(pieces >= model.size, lengths)] = [i for w in written for i in w]
    return ids.astype("<i4"), np.concatenate(([0], np.cumsum(lengths)))[bounds]


def _plain(spelled: bytes | memoryview) -> str:
    """The text behind the bytes of its pieces."""
    return str(spelled, "utf-8", "replace").replace(SPACE, " ")[1:]


def decode(ids: bytes, written: list[bytes]) -> str:
    """The text that packed piece ids spell."""
    return _plain(b"".join(map(written.__getitem__, np.frombuffer(ids, "<i4").tolist())))


def _decode_all(ids: np.ndarray, bounds: np.ndarray, model: Model) -> Iterator[str]:
    """The texts that piece ids spell, where text ``i`` has those from ``bounds[i]`` on."""
    _, offsets, spelled = model.spelled.take(pa.array(ids)).buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds].tolist()
    whole = memoryview(spelled or b"")
    return (_plain(whole[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True))


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after the other, and their number in each text.

    A word begins at a run of spaces, or with the text. Pieces never cross its start.
    """
    marked = [(SPACE + text.replace(" ", SPACE)).encode() if text else b"" for text in texts]
    bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, marked), np.int64, len(marked)))))
    joined = b"".join(marked)
    chars, (a, b, c) = np.frombuffer(joined, np.uint8), SPACE.encode()
    space = np.zeros(len(chars) + 1, bool)
    space[:-3] = (chars[:-2] == a) & (chars[1:-1] == b) & (chars[2:] == c)
    start = space.copy()
    start[3:] &= ~space[:-3]
    start[bounds] = True
    starts = np.flatnonzero(start)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(joined)])
    return words, np.diff(np.searchsorted(starts, bounds))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str]]]:
    """Rows in lists of about ``CHUNK_CHARS`` characters."""
    rows, chars = [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            rows.append((key.as_py(), text.as_py() or ""))
            chars += len(rows[-1][1])
            if chars >= CHUNK_CHARS:
                yield rows
                rows, chars = [], 0
    if rows:
        yield rows


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, seed: int = 0) -> DataFrame:
    """``k`` distinct segmentations of each text.

    Rows hold ``doc_id``, ``sample`` (from 1, greatest noisy value first), ``ids``
    (little-endian 32-bit piece ids), ``log_prob``, ``log_inclusion`` and ``exact``:
    whether decoding the ids gives the text again. Texts that hold the model's
    own space mark decode with a space in its place and aren't exact.
    """
    with open(model_path, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema(
        [("doc_id", pa.int64()), ("sample", pa.int32()), ("ids", pa.binary())]
        + [("log_prob", pa.float64()), ("log_inclusion", pa.float64()), ("exact", pa.bool_())]
    )

    def cut(rows: list[tuple[int | None, str]], lattice: Lattice) -> Iterator[tuple]:
        model = lattice.model
        words, sizes = split_words([text for _, text in rows])
        words = words.dictionary_encode()
        states = lattice.find(words.dictionary.to_pylist())[words.indices.to_numpy()]
        keys = np.array([(key or 0) % 2**64 for key, _ in rows], np.uint64) * WORD + np.uint64(seed)
        rounds, bars = lattice.top(states, sizes, (keys ^ (keys >> np.uint64(31))) * FACTOR, k)
        for n, (texts, paths) in enumerate(rounds, 1):
            ids, bounds = _ids(lattice.piece[paths.option], paths.bounds, model)
            for i, (d, text) in enumerate(zip(texts.tolist(), _decode_all(ids, bounds, model), strict=True)):
                packed, log_p = ids[bounds[i] : bounds[i + 1]].tobytes(), float(paths.log_p[i])
                gap = log_p - bars[d]
                kept = gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 50.0))))
                yield rows[d][0], n, packed, log_p, kept, text == rows[d][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = load_lattice(proto.value)
        for rows in _chunks(batches):
            columns = zip(*cut(rows, lattice), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ROW_TYPE)


def segmentation_report(docs: DataFrame, model_path: str) -> DataFrame:
    """The samples of every document with a digest in place of the ids."""
    return sample_segmentations(docs, model_path).select(
        "doc_id",
        "sample",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "log_prob",
        "log_inclusion",
        "exact",
    )
