"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search goes through a text boundary by boundary and keeps, for each, the
piece that the best path ends with.  No piece is longer than a known maximum,
so only that many boundaries can still matter.  As soon as the paths from all
of them meet in one boundary, the ids before it are final and are given out, so
memory doesn't grow with the text.

In a unigram vocabulary the best path has the largest sum of scores.  In a BPE
vocabulary it is the one that merging would give: two pieces may follow each
other exactly if merging their joint text gives these two pieces again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from postline.llm.spans import byte_slices
from postline.llm.tables import documents, tokenizer_file

SPACE = "▁"
#: stretches and pairs of pieces that a worker remembers, at most
CACHED = 400_000


@dataclass
class Vocabulary:
    """Ordinary pieces with their ids and scores; ``merges`` tells BPE from unigram vocabularies."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown: int
    merges: bool = True
    longest: int = field(init=False)
    #: cuts a text where no piece reaches across
    stretches: re.Pattern[str] = field(init=False)
    #: finds all pieces in a text
    matcher: ahocorasick.Automaton = field(init=False)
    _follows: dict[tuple[str, str], bool] = field(init=False, default_factory=dict)
    _growth: dict[str, list[tuple[float, str, str]]] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.ids), default=1)
        self.matcher = ahocorasick.Automaton()
        for piece in self.ids:
            self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.stretches = re.compile(self._stretch_pattern())

    def _stretch_pattern(self) -> str:
        bare = [piece.lstrip(SPACE) for piece in self.ids]
        if any(SPACE in piece for piece in bare):
            return "(?s).+"
        letters = {c for piece in bare for c in piece if c.isalpha()}
        if not letters or any(0 < sum(c in letters for c in piece) < len(piece) for piece in bare):
            return f"{SPACE}+[^{SPACE}]*"
        known = "".join(sorted(letters))
        return f"{SPACE}*[{known}]+|{SPACE}*[^{known}{SPACE}]+|{SPACE}+"

    @classmethod
    def load(cls, path: str, merges: bool = True) -> Vocabulary:
        """Read the pieces of a ``.model`` file."""
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_file=path)
        every = range(m.get_piece_size())
        plain = [i for i in every if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        ids = {m.id_to_piece(i): i for i in plain}
        return cls(ids, {m.id_to_piece(i): m.get_score(i) for i in plain}, [i for i in every if m.is_byte(i)], m.unk_id(), merges)

    def growth(self, piece: str) -> list[tuple[float, str, str]]:
        """Cost, first part and last part after each merge that makes up a piece; empty if merging makes no such piece."""
        steps = self._growth.get(piece)
        if steps is None:
            parts, steps = list(piece), []
            while len(parts) > 1:
                found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids]
                if not found:
                    break
                cost, i = min(found)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                steps.append((cost, parts[0], parts[-1]))
            steps = self._growth[piece] = [*steps, (inf, "", "")] if len(parts) == 1 else []
        return steps

    def follows(self, a: str, b: str) -> bool:
        """Whether merging leaves ``a`` and ``b`` as neighbours.

        Both grow side by side, the cheapest merge first and the left one of two
        equals.  They stay apart unless the two parts that meet between them
        can merge before either of them grows on.
        """
        known = self._follows.get((a, b))
        if known is None:
            if len(self._follows) >= CACHED:
                self._follows.clear()
            known = self._follows[a, b] = self._stay_apart(a, b)
        return known

    def _stay_apart(self, a: str, b: str) -> bool:
        left, right = self.growth(a), self.growth(b)
        if not left or not right:
            return False
        i = j = 0
        last, first = a[-1], b[0]
        while True:
            across = -self.scores.get(last + first, -inf)
            if across < left[i][0] and across <= right[j][0] and across < inf:
                return False
            if left[i][0] == right[j][0] == inf:
                return True
            if left[i][0] <= right[j][0]:
                last = left[i][2]
                i += 1
            else:
                first = right[j][1]
                j += 1

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece; a character without one is spelled in bytes, or unknown."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]


def stream_pieces(text: str, v: Vocabulary) -> Iterator[str]:
    """The pieces of ``text`` (spaces as ``▁``), each as soon as no later character can change it."""
    longest, merges, known = v.longest, v.merges, v._follows
    done = end = 0  # everything before done is final; end is the boundary that pieces are sought for
    last: dict[int, str] = {0: ""}  # the piece that the best path to a boundary ends with
    total = {0: 0.0}
    for at, piece in chain(v.matcher.iter(text), [(len(text), "")]):
        while end <= at:
            if end not in last:  # no piece leads here: the character stands alone
                last[end] = text[end - 1]
                if not merges:
                    total[end] = total[end - 1] - 1e3
            if end - done >= 2 * longest:
                # the best paths to all boundaries that pieces can still start from, back to where they meet
                meet = meeting(set(range(end - longest + 1, end + 1)), last, done)
                yield from path_between(done, meet, last)
                last = {k: x for k, x in last.items() if k >= meet}
                total = {k: x for k, x in total.items() if k >= meet}
                done = meet
            end += 1
        if merges:
            if end not in last:
                before = last.get(end - len(piece))
                if before is not None and (not before or known.get((before, piece)) or v.follows(before, piece)):
                    last[end] = piece
        elif (start := end - len(piece)) in total:
            score = total[start] + v.scores[piece]
            if end not in total or score > total[end]:
                last[end], total[end] = piece, score
    yield from path_between(done, len(text), last)


def meeting(alive: set[int], last: dict[int, str], done: int) -> int:
    """The last boundary that the best paths to all of ``alive`` share."""
    while len(alive) > 1:
        far = max(alive)
        alive.remove(far)
        alive.add(max(far - len(last[far]), done))
    return alive.pop()


def path_between(start: int, end: int, last: dict[int, str]) -> list[str]:
    """The pieces of the best path from one boundary to another."""
    path = []
    while end > start:
        path.append(last[end])
        end -= len(last[end])
    return path[::-1]


class Encoder(dict):
    """Ids (as int32 bytes) of stretches of text that no piece reaches across, kept for the next time."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.stretches = vocabulary.stretches.findall

    def __missing__(self, stretch: str) -> bytes:
        ids = [i for piece in stream_pieces(stretch, self.vocabulary) for i in self.vocabulary.piece_ids(piece)]
        found = np.array(ids, np.int32).tobytes()
        if len(stretch) <= 4 * self.vocabulary.longest:
            if len(self) >= CACHED:
                self.clear()
            self[stretch] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for a null or empty one."""
        if not text:
            return np.zeros(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.__getitem__, self.stretches(marked))), np.int32)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, v: Vocabulary) -> None:
        self.bytes = {i: piece.replace(SPACE, " ").encode() for piece, i in v.ids.items()}
        self.bytes |= {i: bytes([b]) for b, i in enumerate(v.byte_ids)}

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts first; ids of no piece give nothing."""
        found = b"".join([self.bytes.get(i, b"") for i in ids.tolist()])
        return found.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def shared_coders(model: str, merges: bool) -> tuple[Encoder, Decoder]:
    """The coders of a model, kept by a Python worker from one task to the next."""
    vocabulary = Vocabulary.load(model, merges)
    return Encoder(vocabulary), Decoder(vocabulary)


def encode_texts(docs: DataFrame, model: str, merges: bool = True) -> DataFrame:
    """``docs`` with two last columns: ``token_ids`` and ``restored``.

    ``model`` is the path of a ``.model`` file on every executor.
    ``restored`` tells whether decoding the ids gives the text back, which fails
    only for texts that hold the character ``▁`` itself.  A null or empty text
    has no ids and counts as restored.  Columns of ``docs`` with these names
    are replaced.
    """
    docs = docs.drop("token_ids", "restored")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = shared_coders(model, merges)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                ids = [encoder.encode(text) for text in texts]
                restored = [decoder.decode(x) == (text or "") for x, text in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, lists, pa.array(restored, pa.bool_())], [*part.schema.names, "token_ids", "restored"]
                )

    added = [StructField("token_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]
    return docs.mapInArrow(encode, StructType([*docs.schema, *added]))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document in the 32k byte-fallback vocabulary."""
    found = encode_texts(documents(spark, folder).select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")
