"""Token counts of whole texts, without keeping a single token id.

Sizing a training set needs only the number of tokens of each text.  Texts are
encoded in Arrow functions that return lengths alone.  Within a task, texts are
handed to the tokenizer in batches of about equal bytes, so a batch of long
texts takes no more memory than one of short texts, and a long text is cut
where no token can reach across.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.tables import documents, tokenizer_file

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 16
TOKEN_LIMIT = 4096

#: a single space after a visible character and before a letter
_BREAK = re.compile(r"(?<=[^\s▁]) (?=[^\W\d_])")


def length_encoder(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether it adds a space before each text."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], True
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)], False


def safe_pieces(text: str, adds_space: bool, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text into pieces whose token counts add up to that of the text.

    Cuts lie before a word that follows a single space.  A tokenizer that puts
    a space before each text restores the space at the cut by itself, so it is
    left out there.  A stretch without such a place stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > size and (found := _BREAK.search(text, start + size)):
        pieces.append(text[start : found.start()])
        start = found.end() if adds_space else found.start()
    pieces.append(text[start:])
    return pieces


def count_batches(texts: list[str], encode: Callable[[list[str]], list[int]], adds_space: bool, size: int) -> list[int]:
    """Token counts of texts, encoded in batches of about ``size`` bytes."""
    counts = [0] * len(texts)
    batch: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        for owner, n in zip(owners, encode(batch), strict=True):
            counts[owner] += n
        batch.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for piece in safe_pieces(text, adds_space):
            n_bytes = len(piece.encode())
            if batch and held + n_bytes > size:
                flush()
                held = 0
            batch.append(piece)
            owners.append(i)
            held += n_bytes
    if batch:
        flush()
    return counts


def token_counts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """One row per text: id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a SentencePiece ``.model`` or a ``.json`` file
    that every executor can open.  No special tokens are added.  A null text
    counts as empty: no bytes, no tokens.  Repeated rows are counted each for
    itself; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, adds_space = length_encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            n = count_batches(texts.to_pylist(), encode, adds_space, BATCH_BYTES)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            tokens = pa.array(n, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with the 32k byte-fallback vocabulary."""
    return token_counts(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
