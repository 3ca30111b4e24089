"""Encode texts as token ids, with a cache so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_CACHE_SIZE = 400_000
_WORDS_PER_CALL = 200
# Matches a space or line feed followed only by UTF-8 encoded Latin or Cyrillic letters.
_PLAIN_WORD_RE = re.compile(
    rb"[ \n](?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4-\xc9\xd0\xd1].)++"
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, by default the byte-level BPE in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def read_piece_model(path: str | None = None) -> bytes:
    """Read a SentencePiece model, by default the BPE with byte fallback in ``TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    )
    return file.read_bytes()


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding ``_split_at_word_ends`` chunks separately preserves a text's ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(byte in config["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and _remain_unsplit([token["content"].encode()])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _split_at_word_ends(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts after each word; return the chunks and the index of each text's first chunk."""
    data = b"".join(texts)
    raw = np.frombuffer(data, np.uint8)
    # Visible ASCII and the characters from U+00C0 to U+07FF are never whitespace.
    ends_visible = (raw > 0x20) & (raw < 0x7F) | np.roll(
        (raw >= 0xC3) & (raw <= 0xDF), 1
    )
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = ends_visible[:-1] & (
        (raw[1:] == ord(" ")) | (raw[1:] == ord("\n"))
    )
    # Splitting off trailing full stops and commas greatly improves the cache hit rate.
    is_letter = (raw | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & (
        (raw[1:] == ord(".")) | (raw[1:] == ord(","))
    )
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return chunks, np.searchsorted(offsets, text_starts)


def _remain_unsplit(tokens: list[bytes]) -> bool:
    return len(_split_at_word_ends(tokens)[0]) == len(tokens)


class WordwiseEncoder(ABC):
    """Encodes texts as ``ID_TYPE`` bytes, word by word when that yields identical token ids."""

    def __init__(self, by_word: bool) -> None:
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        if not self._by_word:
            return self._encode_each([text.decode() for text in texts])
        chunks, text_starts = _split_at_word_ends(texts)
        dict_array = chunks.dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        new_ids = self._encode_words(
            [word for word, cached in zip(words, ids) if cached is None]
        )
        # Frequent words tend to appear early, so a full cache needs no eviction.
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known |= new_ids
        ids = [cached or new_ids[word] for word, cached in zip(words, ids)]
        _, offsets, data = (
            pa.array(ids, pa.large_binary()).take(dict_array.indices).buffers()
        )
        bounds = np.frombuffer(offsets, np.int64)[text_starts].tolist()
        return [data[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])]

    @abstractmethod
    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> list[bytes]: ...

    @abstractmethod
    def _encode_words(self, chunks: list[bytes]) -> dict[bytes, bytes]: ...


class Encoder(WordwiseEncoder):
    """Produces the same ids as ``Tokenizer.encode``, without adding special tokens.

    If ``plain_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, *, plain_specials: bool = False) -> None:
        super().__init__(_supports_wordwise_encoding(json.loads(tokenizer_json)))
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # If no token can span two plain words, regex pre-tokenization is unnecessary overhead.
        self._for_plain_words = self._tokenizer
        if self._by_word and self._keeps_words_apart():
            self._for_plain_words = Tokenizer(self._tokenizer.model)
            self._for_plain_words.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=False
            )

    def _keeps_words_apart(self) -> bool:
        spanning = b"".join(
            token for token in self.spellings() if b"\n" in token or b" " in token[1:]
        )
        is_blank = not spanning.decode(errors="replace").strip()
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        always_merges = not getattr(self._tokenizer.model, "ignore_merges", True)
        return is_blank and always_merges and not any(map(str.isalpha, added))

    def spellings(self) -> list[bytes]:
        # The byte-level alphabet maps visible bytes to themselves and the rest, in order, above 255.
        code_points = sorted(map(ord, ByteLevel.alphabet()))
        remapped = sorted(set(range(256)).difference(code_points))
        byte_decoder = dict(zip(code_points[-len(remapped) :], remapped, strict=True))
        tokens = map(self._tokenizer.id_to_token, range(len(self._token_bytes)))
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Encode chunks, concatenating them where that preserves their ids to halve the cost."""
        plain, joinable, standalone = [], [], []
        for chunk in chunks:
            if _PLAIN_WORD_RE.fullmatch(chunk):
                plain.append(chunk)
            else:
                last_char = chunk.decode()[-1]
                is_joinable = (
                    chunk[0] in b" \n" and last_char != " " and last_char.isprintable()
                )
                (joinable if is_joinable else standalone).append(chunk)
        ids = self._encode_joined(self._for_plain_words, plain)
        ids += self._encode_joined(self._tokenizer, joinable)
        ids += self._encode_each([chunk.decode() for chunk in standalone])
        return dict(zip(plain + joinable + standalone, ids, strict=True))

    def _encode_joined(self, tokenizer: Tokenizer, chunks: list[bytes]) -> list[bytes]:
        batch_starts = range(0, len(chunks), _WORDS_PER_CALL)
        batches = (
            [b"".join(chunks[i : i + _WORDS_PER_CALL]).decode()] for i in batch_starts
        )
        encodings = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0]
            for batch in batches
        )
        ids = b"".join(
            np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
        )
        offsets = np.cumsum(np.r_[0, self._token_bytes[np.frombuffer(ids, ID_TYPE)]])
        bounds = (
            np.searchsorted(offsets, np.cumsum([0, *map(len, chunks)]))
            * ID_TYPE.itemsize
        )
        return list(
            map(ids.__getitem__, map(slice, bounds.tolist(), bounds[1:].tolist()))
        )


def make_worker_encoder_factory(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[], Encoder]:
    """Return a factory for one encoder per Python worker, so its tasks share a word cache."""
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def get_or_create_encoder() -> Encoder:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_or_create_encoder


class SentencePieceEncoder(WordwiseEncoder):
    """Encodes with a SentencePiece model. Texts must already start with its dummy prefix space."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        self._line_feed = self._model.piece_to_id("<0x0A>")
        probe_text = " a  \n b "
        super().__init__(
            self._model.is_byte(self._line_feed)
            and self._model.normalize(probe_text)
            == f" {probe_text}".replace(" ", _PIECE_SPACE)
            and not any(
                {_PIECE_SPACE, "\n"} & {*piece.lstrip(_PIECE_SPACE)}
                for piece in self._pieces
            )
            and _remain_unsplit([piece.encode() for piece in self._pieces])
        )

    def spellings(self) -> list[bytes]:
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(piece_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for piece_id, piece in enumerate(self._pieces)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        unprefixed = (text.removeprefix(" ") for text in texts)
        return [
            np.array(self._model.encode(text), ID_TYPE).tobytes() for text in unprefixed
        ]

    def _encode_words(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Encode chunks in batches, delimited by line feeds since no piece contains one."""
        ids_by_chunk = {}
        for batch_start in range(0, len(chunks), _WORDS_PER_CALL):
            batch = chunks[batch_start : batch_start + _WORDS_PER_CALL]
            (ids,) = self._encode_each([b"\n".join([b"", *batch, b""]).decode()])
            line_feeds = np.flatnonzero(np.frombuffer(ids, ID_TYPE) == self._line_feed)
            bounds = line_feeds[
                np.cumsum([0, *(chunk.count(b"\n") + 1 for chunk in batch)])
            ]
            starts = (bounds[:-1] + 1) * ID_TYPE.itemsize
            ends = bounds[1:] * ID_TYPE.itemsize
            chunk_token_ids = map(
                ids.__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            ids_by_chunk.update(zip(batch, chunk_token_ids, strict=True))
        return ids_by_chunk
