"""Byte-level BPE with the sentencepiece library, built from a file of ranks.

Merging the pair of lowest rank first is what a sentencepiece BPE model does when
a piece scores minus its rank.  So the model is written directly from the
vocabulary: every byte stands for one letter, normalisation is the identity, and a
piece's position is its id.  Texts are cut by the vocabulary's split pattern first;
a match that is itself a piece is taken whole.

Null text counts as empty and encodes to no ids.  Repeated rows give repeated
results, an empty table an empty one, and other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.text import PieceCache, documents, map_arrow

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the letter with this code plus b: none of them is white space.
_FIRST_LETTER = 0x4E00
_LETTERS = {b: _FIRST_LETTER + b for b in range(256)}
#: Bytes of pieces and ids that a worker remembers.
CACHE_BYTES = 32 << 20
_CODECS: dict[str, ByteBpe] = {}


def _as_letters(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_LETTERS)


def serialised_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the positions (ranks) in ``pieces``."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=_as_letters(piece), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.vocab_size = len(pieces) + 1
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.pieces = sorted(ranks, key=ranks.__getitem__)
        if [ranks[p] for p in self.pieces] != list(range(len(ranks))):
            raise ValueError(f"{path}: ranks must count up from 0")
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(self.pieces))
        self.cache = PieceCache(self._encode, np.uint16 if len(ranks) <= 2**16 else np.uint32, CACHE_BYTES)
        self.decimals = [str(i).encode() for i in range(len(ranks))]

    def _encode(self, texts: list[str]) -> list[list[int]]:
        matches = [[m.encode() for m in self.split.findall(text)] for text in texts]
        new = list({m for found in matches for m in found if m not in self.ranks})
        ids = dict(zip(new, self.model.encode([_as_letters(m) for m in new], num_threads=1), strict=True))
        whole = {m: [self.ranks[m]] for found in matches for m in found if m in self.ranks}
        ids |= whole
        return [[i for m in found for i in ids[m]] for found in matches]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, self.cache.dtype) for ids in self.cache.all_ids(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.pieces[i] for i in ids.tolist()])


def codec(path: str) -> ByteBpe:
    """The codec of a rank file, kept for a worker's later tasks."""
    if path not in _CODECS:
        _CODECS[path] = ByteBpe(path)
    return _CODECS[path]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ``ids`` (array<int>) of every text."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [i.astype(np.int32) for i in codec(ranks).encode(batch["text"].to_pylist())]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
        return pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(rows, step, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes).
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = codec(ranks)
        n, ids_digest, text_digest = [], [], []
        for ids in bpe.encode(batch["text"].to_pylist()):
            numbers = ids.tolist()
            n.append(len(numbers))
            ids_digest.append(hashlib.sha256(b",".join([bpe.decimals[i] for i in numbers])).hexdigest())
            text_digest.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(rows, step, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``round_trip`` of all documents with the multilingual byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(documents(spark, data_dir), f"{folder}/byte_bpe_multi_50k.tiktoken")
