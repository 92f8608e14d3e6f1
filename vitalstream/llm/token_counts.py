"""Token counts of whole texts from a compiled byte-level BPE tokenizer.

Two deterministic transducers replace the tokenizer.  ``Splitter`` reads
characters and marks where words start.  ``WordCounter`` reads the bytes of a
word and adds to a running count of tokens on every transition, so no token is
ever formed.

A text is read in chunks at once.  The first pass finds, for every chunk, the
splitter's last state for each state it may start in.  These maps compose, and
a parallel prefix scan gives the true start state of every chunk for the second
pass.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.llm.common import read_table, ship_package

# Character classes: letters (those of 's 't 'm 'd 're 've 'll apart), numbers, the space,
# other white space, the apostrophe, anything else, and the end of a text.
LETTER, STMD, R, V, L, E, NUMBER, SPACE, WHITE, QUOTE, OTHER, END = range(12)
# A mark on a transition: a word starts at this character, or at the one before.
HERE, BEFORE = 1, 2
NEVER = 2**31 - 1


def character_classes(tokenizer) -> np.ndarray:
    """The class of every code point, as the tokenizer sees it."""
    import regex

    # surrogates stand in no text; a letter keeps the places in order
    points = "".join("a" if 0xD800 <= c < 0xE000 else chr(c) for c in range(sys.maxunicode + 1))
    classes = np.full(len(points), OTHER, np.uint8)
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    for pattern, sample, kind in ((r"\p{L}", "a", LETTER), (r"\p{N}", "1", NUMBER), (r"\s", None, WHITE)):
        for found in regex.finditer(pattern, points):
            c = points[found.start()]
            # the library may not know the newest characters yet
            if not sample or unicodedata.category(c) != "Cn" or len(split(sample + c)) == 1:
                classes[found.start()] = kind
    for characters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), (" ", SPACE), ("'", QUOTE)):
        classes[[ord(c) for c in characters]] = kind
    return classes


class Splitter:
    """Marks word starts like the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|white space``."""

    STATES = ("start", "letters", "numbers", "others", "space", "white", "spaces", "whites", "quote", "'r", "'v", "'l")

    def __init__(self, classes: np.ndarray):
        self.classes = classes
        steps = [[self._step(state, kind) for kind in range(END + 1)] for state in self.STATES]
        self.next = np.array([[self.STATES.index(to) for to, _ in row] for row in steps], np.uint8)
        self.marks = np.array([[mark for _, mark in row] for row in steps], np.uint8)

    def _step(self, state: str, kind: int) -> tuple[str, int]:
        letter = kind <= E
        if kind == END:
            return "start", BEFORE if state in ("'r", "'v", "'l") else 0
        new = "letters" if letter else {NUMBER: "numbers", SPACE: "space", WHITE: "white", QUOTE: "quote", OTHER: "others"}[kind]
        if state == "quote" and kind in (STMD, R, V, L):
            return {STMD: "start", R: "'r", V: "'v", L: "'l"}[kind], 0
        if state in ("'r", "'v", "'l"):
            if kind == (L if state == "'l" else E):
                return "start", 0
            return new, BEFORE if letter else BEFORE | HERE
        if state in ("space", "white", "spaces", "whites") and kind in (SPACE, WHITE):
            return "spaces" if kind == SPACE else "whites", 0
        run = "others" if kind == QUOTE else new
        if state == "spaces":  # the last space belongs to the word after it
            return run, BEFORE
        if state == "whites":
            return new, BEFORE | HERE
        if state == "space" or state == run or state == "quote" and run == "others":
            return run, 0
        return new, HERE

    def starts(self, points: np.ndarray, width: int = 64) -> np.ndarray:
        """Where words start in ``points``: code points of texts that each close with -1."""
        kinds = np.full(-(-len(points) // width) * width, END, np.uint8)
        kinds[:len(points)] = np.where(points < 0, END, self.classes[points])
        chunks = np.ascontiguousarray(kinds.reshape(-1, width).T)
        maps = np.tile(np.arange(len(self.STATES), dtype=np.uint8), (chunks.shape[1], 1))
        for column in chunks:
            maps = self.next[maps, column[:, None]]
        reach = 1
        while reach < len(maps):  # each map comes to cover twice as many chunks
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
            reach *= 2
        state = np.concatenate([[0], maps[:-1, 0]]).astype(np.uint8)
        marks = np.empty_like(chunks)
        for column, mark in zip(chunks, marks, strict=True):
            mark[:] = self.marks[state, column]
            state = self.next[state, column]
        marks = marks.T.reshape(-1)
        begins = marks & HERE > 0
        begins[:-1] |= marks[1:] & BEFORE > 0
        return np.flatnonzero(begins)


class WordCounter:
    """Counts the tokens of words, given as bytes, by a transducer that is compiled as words need it.

    A state tells all that later bytes can depend on.  A token that ends later
    starts somewhere in the bytes read; the state holds each such start with
    the bytes since then, the tokens that can't follow there, and the count so
    far less that of the whole prefix.  The states are finitely many; should
    they pass ``most``, they are dropped and compiled again.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], most: int = 200_000):
        self.most = most
        self.merge = {pair: rank for rank, pair in enumerate(merges)}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        for pair in merges:
            self.halves.setdefault(b"".join(pair), pair)
        self.tokens = sorted([*self.halves, *(bytes([b]) for b in range(256))])
        self.place = {token: i for i, token in enumerate(self.tokens)}
        self.longer: dict[bytes, tuple[int, int]] = {}  # places of the tokens that go on after a prefix
        for i, token in enumerate(self.tokens):
            for end in range(len(token)):
                self.longer[token[:end]] = self.longer.get(token[:end], (i, i))[0], i + 1
        self.partners: dict[bytes, list[tuple[int, bytes]]] = {}
        for (left, right), rank in self.merge.items():
            self.partners.setdefault(left, []).append((rank, right))
        opens: dict[bytes, list[tuple[int, int]]] = {}
        for i, token in enumerate(self.tokens):
            for piece, end in self._edge(token, 0):
                opens.setdefault(piece, []).append((end, i))
        self.opens = {piece: np.array(found, np.int32).T for piece, found in opens.items()}
        self.crossing, self.none = cache(self._crossing), np.zeros(0, np.int32)
        self._clear()

    def __getstate__(self) -> dict:
        return {"merges": list(self.merge), "most": self.most}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, int]]:
        """The pieces that stand at one end of a token while it is merged, and the rank that ends each."""
        end = NEVER
        while True:
            yield token, end
            if token not in self.halves:
                return
            end = self.merge[self.halves[token]]
            token = self.halves[token][side]

    def _clear(self) -> None:
        self.blocked, self.kinds = cache(self._blocked), {}
        self.meaning: list[list[tuple[bytes, bytes | None, int]]] = []
        self.numbers: dict[tuple, int] = {}
        self.next, self.more = np.full((1024, 256), -1, np.int32), np.zeros((1024, 256), np.int8)
        self._state([(b"", None, 0)])

    def _crossing(self, left: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Merges of ``left`` with the first piece of a token, by rank, and the places of these tokens."""
        ranks, places = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for rank, right in sorted(self.partners.get(left, ())):
            ends, found = self.opens[right]
            places.append(found[ends >= rank])
            ranks.append(np.full(len(places[-1]), rank, np.int32))
        return np.concatenate(ranks), np.concatenate(places)

    def _blocked(self, token: bytes) -> np.ndarray:
        """Places of the tokens that never follow ``token``: some merge would cross the border first."""
        found = np.zeros(len(self.tokens), bool)
        for left, end in self._edge(token, 1):
            ranks, places = self.crossing(left)
            found[places[:ranks.searchsorted(end)]] = True
        return np.flatnonzero(found).astype(np.int32)

    def _state(self, starts: list[tuple[bytes, bytes | None, int]]) -> int:
        """The state with these starts: bytes since then, the token before, and the count less that of the prefix."""
        kept, name = [], []
        for since, before, count in starts:
            low, high = self.longer[since]
            kind = None
            if before is not None:
                blocked = self.blocked(before)
                part = blocked[blocked.searchsorted(low):blocked.searchsorted(high)]
                if len(part) == high - low:
                    continue
                kind = self.kinds.setdefault(part.tobytes(), len(self.kinds))
            kept.append((since, before, count))
            name.append((since, kind, count))
        number = self.numbers.setdefault(tuple(name), len(self.meaning))
        if number == len(self.meaning):
            self.meaning.append(kept)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.more = np.concatenate([self.more, np.zeros_like(self.more)])
        return number

    def _compile(self, state: int, byte: int) -> None:
        last, starts = None, []
        for since, before, count in self.meaning[state]:
            since += bytes([byte])
            at = self.place.get(since)
            if at is not None and last is None:
                blocked = self.none if before is None else self.blocked(before)
                i = blocked.searchsorted(at)
                if i == len(blocked) or blocked[i] != at:
                    last, more = since, count + 1
            if since in self.longer:
                starts.append((since, before, count))
        to = self._state([*((since, before, count - more) for since, before, count in starts), (b"", last, 0)])
        self.next[state, byte], self.more[state, byte] = to, more

    def __call__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of each word; all are read side by side, byte by byte."""
        if len(self.meaning) > self.most:
            self._clear()
        order = np.argsort(-sizes, kind="stable")
        starts, active = starts[order], len(sizes) - np.searchsorted(sizes[order][::-1], np.arange(1, sizes.max(initial=0) + 1))
        state, counts = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), np.int64)
        for at, n in enumerate(active.tolist()):
            byte = data[starts[:n] + at]
            to = self.next[state[:n], byte]
            new = np.flatnonzero(to < 0)
            if len(new):
                for key in np.unique(state[new].astype(np.int64) * 256 + byte[new]).tolist():
                    self._compile(*divmod(key, 256))
                to = self.next[state[:n], byte]
            counts[:n] += self.more[state[:n], byte]
            state[:n] = to
        result = np.empty_like(counts)
        result[order] = counts
        return result


class TokenCounter:
    """Counts tokens as the library does for a byte-level BPE file (``tokenizers`` JSON).

    Special tokens standing in a text count one each, and none is added.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split, added = spec["pre_tokenizer"], spec["added_tokens"]
        if (spec["model"]["type"], split["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None) or split["add_prefix_space"] \
                or not split["use_regex"] or spec["model"].get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self.special = [t["content"] for t in added]
        # printable bytes stand for themselves, the others for the characters from 256 on
        plain = [b for b in range(256) if 33 <= b < 127 or 161 <= b and b != 173]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.count_words = WordCounter([tuple(bytes(byte[c] for c in half) for half in pair) for pair in merges])
        self.splitter = Splitter(character_classes(Tokenizer.from_file(path)))

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        import regex

        parts, owner, total = [], [], np.zeros(len(texts), np.int64)
        special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        for i, text in enumerate(texts):
            cut = special.split(text) if any(s in text for s in self.special) else [text]
            total[i] = len(cut) - 1
            parts += cut
            owner += [i] * len(cut)
        # a zero closes every part; its class is set apart by its place
        points = np.frombuffer("".join(p + "\0" for p in parts).encode("utf-32-le"), np.int32).copy()
        ends = np.cumsum([len(p) + 1 for p in parts])
        points[ends - 1] = -1
        starts = self.splitter.starts(points)
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        places = np.concatenate([[0], np.cumsum(width)])
        data = np.frombuffer("".join(p + "\0" for p in parts).encode(), np.uint8)
        part = np.searchsorted(ends, starts, side="right")
        stops = np.minimum(np.append(starts[1:], len(points)), ends[part] - 1)
        counts = self.count_words(data, places[starts], places[stops] - places[starts])
        return total + np.bincount(np.array(owner, np.int64)[part], counts, len(texts)).astype(np.int64)


def count_tokens(texts: DataFrame, counter: TokenCounter, slice_size: int = 250_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every text in ``doc_id, text``.

    Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted each, other columns are not read, and an empty table gives an
    empty one.  Texts are read whole, about ``slice_size`` characters at a time
    where they are shorter.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(counter)

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            counts, part, size = [np.zeros(0, np.int64)], [], 0
            for text in batch.column(1):
                part.append(text.as_py() or "")
                size += len(part[-1])
                if size >= slice_size:
                    counts.append(shared.value(part))
                    part, size = [], 0
            if part:
                counts.append(shared.value(part))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(counts))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = texts.select("doc_id", "text", size.alias("n_bytes"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they are more than a context of ``limit`` tokens holds.

    ``tokenizer`` is a byte-level BPE file; by default ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names.
    """
    counter = TokenCounter(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(read_table(spark, tables_dir, "documents"), counter).withColumn("over_limit", F.col("n_tokens") > limit)
