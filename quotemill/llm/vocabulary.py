"""Load tokenizer files and split texts into pre-tokens that can be encoded independently.

Words repeat across a corpus, so encoding each distinct pre-token once is much cheaper than encoding each text. The
token ids match the tokenizer library's as long as no token can span a split point. A pre-token may start at a space or
line feed that follows a visible character, or at punctuation that follows an ASCII letter. The tokenizer is inspected
to determine which of these delimiters are safe. If none is, each text is a single pre-token, which is slower but still
exact.
"""

import os
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import islice
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

Encoder = Callable[[Sequence[bytes]], list[list[int]]]
Value = TypeVar("Value")

_SPACE_SYMBOL = "▁"
_WHITESPACE_CHARS = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
    _SPACE_SYMBOL
]
_DELIMITERS = " \n" + string.punctuation

# Serialized ``normalizer_spec {add_dummy_prefix: false}``. Appending it to a model proto overrides only that setting.
_WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"

_CHUNK_BYTES = 1 << 20
_MAX_CACHED_PRE_TOKEN_BYTES = 64
_PRE_TOKENS_PER_CALL = 64


def _whitespace_suffix_mask() -> np.ndarray:
    """Build a lookup table of the byte pairs that may end a whitespace character in UTF-8."""
    table = np.zeros((256, 256), dtype=bool)
    table[:, : ord(" ") + 1] = True
    for encoded in (char.encode() for char in _WHITESPACE_CHARS if not char.isascii()):
        table[encoded[-2], encoded[-1]] = True
    return table


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _decode_words(words: Sequence[bytes]) -> list[str]:
    return [word.decode(errors="replace") for word in words]


def _find_safe_delimiters(tokens: Sequence[str]) -> str:
    """Return the delimiters that never occur at a potential split point inside a token."""
    split_pattern = re.compile(
        rf"(?<=\S)[ \n]|(?<=[A-Za-z])[{re.escape(string.punctuation)}]"
    )
    unsafe_delimiters = {
        delimiter for token in tokens for delimiter in split_pattern.findall(token)
    }
    return "".join(
        delimiter for delimiter in _DELIMITERS if delimiter not in unsafe_delimiters
    )


def _sentencepiece_delimiters(model: sentencepiece.SentencePieceProcessor) -> str:
    """Return the model's safe delimiters. Splitting requires identity normalization and byte fallback."""
    probe = " A  ﬁ\tＡé\n "
    ids = range(model.get_piece_size())
    if model.normalize(probe) != probe.replace(" ", _SPACE_SYMBOL) or not any(
        map(model.is_byte, ids)
    ):
        return ""
    text_piece_ids = (
        i
        for i in ids
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
    )
    return _find_safe_delimiters(
        [model.id_to_piece(i).replace(_SPACE_SYMBOL, " ") for i in text_piece_ids]
    )


def _pipeline_delimiters(tokenizer: tokenizers.Tokenizer) -> str:
    """Return the delimiters at which splitting a text leaves the tokenizer's own pre-tokenization unchanged."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def is_safe_delimiter(delimiter: str) -> bool:
        prefixes = ["a", " It's", " 1A"] + (
            ["a.", "1", "é", "語", "!'"] if delimiter.isspace() else []
        )
        suffixes = [
            delimiter + rest
            for rest in ("", "s", "Ab c", "1", " a", "\n\na", delimiter)
        ]
        return all(
            pre_tokenize(p + s) == pre_tokenize(p) + pre_tokenize(s)
            for p in prefixes
            for s in suffixes
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or token.single_word for token in added_tokens
    ):
        return ""
    return "".join(
        filter(
            is_safe_delimiter,
            _find_safe_delimiters([token.content for token in added_tokens]),
        )
    )


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: ``sequence`` indexes into ``distinct``, and text ``i`` starts at ``bounds[i]``."""

    distinct: list[bytes]
    sequence: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's pre-tokens, given one value per distinct pre-token."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.sequence], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.bounds])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's ``content``, the ``prefix`` it prepends to each text, and its safe delimiters (``marks``)."""

    content: bytes
    is_sentencepiece: bool
    prefix: str
    marks: str

    @staticmethod
    def load(path: str) -> "Vocabulary":
        """Load a Hugging Face ``.json`` or SentencePiece ``.model`` file. Executors do not need access to it."""
        content = Path(path).read_bytes()
        suffix = Path(path).suffix
        if suffix == ".json":
            return Vocabulary(
                content,
                False,
                "",
                _pipeline_delimiters(tokenizers.Tokenizer.from_buffer(content)),
            )
        if suffix != ".model":
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        no_prefix_proto = content + _WITHOUT_DUMMY_PREFIX
        delimiters = _sentencepiece_delimiters(
            sentencepiece.SentencePieceProcessor(model_proto=no_prefix_proto)
        )
        normalized = sentencepiece.SentencePieceProcessor(
            model_proto=content
        ).normalize("a")
        if not delimiters or not normalized.endswith("a"):
            return Vocabulary(content, True, "", "")
        return Vocabulary(
            no_prefix_proto, True, " " * (len(normalized) - 1), delimiters
        )

    def encoder(self) -> Encoder:
        """Return a single-threaded encoder for UTF-8 pre-tokens, without BOS/EOS tokens, truncation or padding."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda words: model.encode(_decode_words(words), num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda words: [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                _decode_words(words), add_special_tokens=False
            )
        ]

    def pre_tokens(self, texts: pa.Array) -> Iterator[PreTokens]:
        """Pre-tokenize the texts in chunks of about 1 MB. A null text is treated as empty and has no pre-tokens."""
        prefix = self.prefix.encode()
        chunk = []
        chunk_bytes = 0
        for scalar in texts.cast(pa.large_binary()):
            text = scalar.as_py()
            chunk.append(prefix + text if text else b"")
            chunk_bytes += len(chunk[-1])
            if chunk_bytes >= _CHUNK_BYTES:
                yield self._cut(chunk)
                chunk, chunk_bytes = [], 0
        if chunk:
            yield self._cut(chunk)

    def _cut(self, texts: list[bytes]) -> PreTokens:
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        delimiter_pos = np.flatnonzero(_byte_mask(self.marks)[data[2:]]) + 2
        after_visible = ~_whitespace_suffix_mask()[
            data[delimiter_pos - 2], data[delimiter_pos - 1]
        ]
        after_letter = _byte_mask(string.ascii_letters)[data[delimiter_pos - 1]]
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[delimiter_pos] = np.where(
            data[delimiter_pos] <= ord(" "), after_visible, after_letter
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        )
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return PreTokens(
            distinct, encoded.indices.to_numpy(), np.searchsorted(offsets, text_offsets)
        )


class EncodingCache(Generic[Value]):
    """Cache of ``digest(token_ids)`` for at most ``capacity`` short pre-tokens.

    Frequent pre-tokens tend to appear early, so a full cache evicts its most recently added entries (LIFO).
    """

    def __init__(
        self, encode: Encoder, digest: Callable[[list[int]], Value], capacity: int
    ):
        self._encode = encode
        self._digest = digest
        self._capacity = capacity
        self._known: dict[bytes, Value] = {}

    def __len__(self) -> int:
        return len(self._known)

    def get(self, pre_tokens: Sequence[bytes]) -> list[Value]:
        values = list(map(self._known.get, pre_tokens))
        miss_indices = (i for i, value in enumerate(values) if value is None)
        while batch_indices := list(islice(miss_indices, _PRE_TOKENS_PER_CALL)):
            for i, token_ids in zip(
                batch_indices,
                self._encode([pre_tokens[i] for i in batch_indices]),
                strict=True,
            ):
                values[i] = self._digest(token_ids)
                if len(pre_tokens[i]) <= _MAX_CACHED_PRE_TOKEN_BYTES:
                    self._known[pre_tokens[i]] = values[i]
            if len(self._known) > self._capacity:
                for _ in range(len(self._known) - self._capacity * 3 // 4):
                    self._known.popitem()
        return values


class SharedVocabulary:
    """A vocabulary broadcast to the executors, with one cache per Python worker that is reused across tasks."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        digest: Callable[[list[int]], Value],
        cache_size: int,
    ):
        self._shared = spark.sparkContext.broadcast(
            {"fields": asdict(Vocabulary.load(path))}
        )
        self._digest = digest
        self._cache_size = cache_size

    def open(self) -> tuple[Vocabulary, EncodingCache]:
        """Return the vocabulary and this worker's cache. Call this inside a task.

        The cache is stored in the worker's copy of the broadcast value and is released with it.
        """
        worker_state = self._shared.value
        vocabulary = Vocabulary(**worker_state["fields"])
        if "cache" not in worker_state:
            worker_state["cache"] = EncodingCache(
                vocabulary.encoder(), self._digest, self._cache_size
            )
        return vocabulary, worker_state["cache"]
