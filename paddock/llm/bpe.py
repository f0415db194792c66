"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a string has exactly one BPE encoding, and dropping the last token of an
encoding leaves the encoding of a shorter prefix. So one table entry per prefix is enough:
its last token. The candidates for it are the vocabulary entries that end there (found by
an automaton over the vocabulary that follows suffix links), and the right one is the
candidate that can stand after the last token of the prefix it leaves. Two tokens can
stand side by side when no merge across their border would have happened before the merges
that built them. Following the entries back from the end gives the exact ids, in time
linear in the string even for one very long word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode White_Space, and the word pattern of the byte-level pre-tokenizer.
SPACE = "\t-\r \x85\xa0  -     　"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words never reach across white space, so a text is first cut there; the pieces repeat and are kept encoded.
PIECES = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")

# Letters and digits that the pattern below knows, but the tokenizers library's older Unicode tables do not.
NEWER = """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf 10940-10959
    10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f 12550-12686 16ea0-16eb8
    16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2 18e00-19191 191a0-191d2 1b123-1b128
    1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff 1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed
    1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e 2cea2-2cead 323b0-33479 3d000-3fc3f
"""
NEWER = re.compile("[" + "".join("-".join(chr(int(c, 16)) for c in r.split("-")) for r in NEWER.split()) + "]")

KEPT_BYTES = 96 << 20  # memory for the encoded pieces that a Python worker remembers, and for the tested pairs
ENTRY_BYTES = 200  # what an entry takes besides its key and value
LONG_PIECE = 100  # longer pieces are not remembered
LONG_TEXT = 1 << 20  # longer texts are encoded in slices of pieces
NEVER = 1 << 62


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _vocabulary(model: dict) -> dict[int, bytes]:
    """The bytes of every token of the merge table, by id."""
    symbols = _byte_of_symbol()
    return {i: bytes(symbols[c] for c in t) for t, i in model["model"]["vocab"].items()}


class Decoder:
    """The texts of one tokenizer file's tokens; all that decoding needs."""

    def __init__(self, spec: bytes):
        model = json.loads(spec)
        self.text_of = _vocabulary(model) | {t["id"]: t["content"].encode() for t in model["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class Encoder:
    """Encoder of one byte-level BPE tokenizer file (the JSON of ``tokenizers``)."""

    def __init__(self, spec: bytes, special: bool = True):
        model = json.loads(spec)
        symbols = _byte_of_symbol()
        text_of = _vocabulary(model)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        ids = {t: i for i, t in text_of.items()}
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = (ids[bytes(symbols[c] for c in t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = ids[text_of[a] + text_of[b]]
            if whole in self.halves:
                raise ValueError("two merges make one token; its encodings are not unique by prefix")
            self.halves[whole], self.rank[a, b] = (a, b, rank), rank
        self.fits: dict[int, bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.ends = ahocorasick.Automaton()
        for token, text in text_of.items():
            if token not in self.halves or self._borders_hold(*self.halves[token]):
                self.ends.add_word(text.decode("latin-1"), (token, len(text)))
        self.ends.make_automaton()
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()} if special else {}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.pieces = _Remembered(self._encode_piece)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one edge of a token while it is built, each with the rank of the merge that takes it in."""
        edge = self.edges[side].get(token)
        if edge is None:
            edge = self.edges[side][token] = [(token, NEVER)]
            while token in self.halves:
                rank, token = self.halves[token][2], self.halves[token][side]
                edge.append((token, rank))
        return edge

    def _borders_hold(self, a: int, b: int, until: int = NEVER) -> bool:
        """No merge across the border of a and b happens before they are complete (and before rank ``until``).

        Of equal merges the leftmost happens first, hence the strict and the weak bound.
        """
        rank_of, right = self.rank.get, self._edge(b, 0)
        for x, x_gone in self._edge(a, 1):
            for y, y_gone in right:
                rank = rank_of((x, y))
                if rank is not None and rank < x_gone and rank <= y_gone and rank < until:
                    return False
        return True

    def _encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        last: list[int | None] = [None] * (len(text) + 1)
        back = [0] * (len(text) + 1)
        fits = self.fits
        for end, (token, size) in self.ends.iter(text):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - size]
            if before is not None:
                pair = before << 32 | token
                if pair not in fits:
                    if len(fits) * ENTRY_BYTES >= KEPT_BYTES:
                        fits.clear()
                    fits[pair] = self._borders_hold(before, token)
                if not fits[pair]:
                    continue
            elif end != size:
                continue
            last[end], back[end] = token, end - size
        at, out = len(text), []
        while at:
            out.append(last[at])
            at = back[at]
        return np.array(out[::-1], "<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else NEWER.sub("\uffff", piece)  # a symbol
        words = [piece[m.start() : m.end()] for m in WORDS.finditer(shown)]
        return self._encode_word(piece) if len(words) == 1 else b"".join([self.pieces[w] for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.added and self.cut.search(text):
            return b"".join([self.added.get(t) or self._encode_plain(t) for t in self.cut.split(text) if t])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if len(text) <= LONG_TEXT:
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        return b"".join(self.pieces[m.group()] for m in PIECES.finditer(text))


class _Remembered(dict):
    """Results of a function by its argument, emptied when they fill their memory."""

    def __init__(self, make):
        super().__init__()
        self.make, self.size = make, 0

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= LONG_PIECE:
            self.size += ENTRY_BYTES + len(key) + len(value)
            if self.size > KEPT_BYTES:
                self.clear()
                self.size = 0
            self[key] = value
        return value


_coders: dict[tuple, Encoder | Decoder] = {}


def worker_coder(kind: type, spec: bytes, *options: bool) -> Encoder | Decoder:
    """The encoder or decoder of this Python worker, kept from task to task."""
    key = (kind, hash(spec), *options)
    if key not in _coders:
        for old in [k for k in _coders if k[0] is kind]:
            del _coders[old]
        _coders[key] = kind(spec, *options)
    return _coders[key]


def tokenizer_spec(path: str | None = None) -> bytes:
    """A tokenizer file's content; by default ``byte_bpe_50k.json`` of the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


def encode_documents(
    docs: DataFrame,
    spec: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    special: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """(id, token_ids): every whole text as little-endian unsigned 32-bit ids.

    A NULL text encodes like an empty one, to no ids. Other columns are not read, repeated
    rows give repeated results, and no row is dropped. With ``special`` the strings of the
    tokenizer's added tokens become those tokens, otherwise they are ordinary text. With
    ``decoded`` the ids are decoded again in the same step, into a column of that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # one tokenizer file, of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_coder(Encoder, shared.value, special).encode
        decode = worker_coder(Decoder, shared.value).decode if decoded else None
        for batch in batches:
            ids = [encode(t or "") for t in batch.column(1).to_pylist()]
            columns, names = [batch.column(0), pa.array(ids, pa.binary())], ["id", "token_ids"]
            if decode:
                columns, names = [*columns, pa.array(map(decode, ids), pa.string())], [*names, "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    made = "token_ids binary, decoded string" if decoded else "token_ids binary"
    out = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, {made}")
    return out.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, spec: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the decoded text to encoded documents (a column of that name is replaced); NULL ids decode to an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)
    rest = encoded.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = worker_coder(Decoder, shared.value).decode
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            texts = pa.array([decode(i or b"") for i in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text_col])

    return rest.mapInArrow(run, rest.selectExpr("*", f"'' AS `{text_col}`").schema)


def round_trip_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the token count and digests of its ids and of the text decoded from them."""
    return encode_documents(docs, tokenizer_spec(tokenizer), decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
