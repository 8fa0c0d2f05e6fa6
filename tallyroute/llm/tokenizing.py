"""Batch tokenization with a per-task cache, so each distinct word is tokenized only once."""

import json
import os
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyroute.llm.words import to_binary_array, lengths_to_offsets, concat_ranges

# A task clears its token cache once the cache exceeds this size.
MEMO_BYTES = 64 << 20
# Plain words per BPE input string. Per-string overhead exceeds the cost of encoding a word, so words are batched.
JOINED_WORDS = 64

# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
# This byte never occurs in valid UTF-8, so it is a safe delimiter for concatenated words.
_SEPARATOR = 0xFF


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachingTokenizer:
    """Caching wrapper that produces the same ids as a ``tokenizers`` definition, without adding special tokens.

    Texts are split at guaranteed byte-level BPE boundaries, and the token ids of each segment are cached. Most
    segments are plain words, which skip pre-tokenization and go directly to the BPE model. For any other kind of
    tokenizer, texts are encoded unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._may_cut = _is_plain_byte_bpe(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the start offset of each text, followed by the final end offset."""
        segments, text_offsets = self._cut(texts)
        encoded = segments.dictionary_encode()
        id_lists = self._recall(encoded.dictionary).take(encoded.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[text_offsets]

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids, self._lengths = np.empty(0, "<u4"), np.empty(0, np.int32)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = _get_bytes_and_offsets(
            texts.fill_null("").cast(pa.binary())
        )
        is_boundary = (
            _find_guaranteed_splits(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments, encoding and caching any cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        cache_indices = np.full(len(segments), -1)
        positions = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            segments.take(misses).cast(pa.string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._may_cut
        for indices, encode in (
            (misses[is_plain], self._merge_words),
            (misses[~is_plain], self._encode_each),
        ):
            new_segments = segments.take(indices)
            ids, lengths = encode(new_segments)
            cache_indices[indices] = len(self._pieces) + np.arange(len(new_segments))
            self._pieces = pa.concat_arrays([self._pieces, new_segments])
            self._ids, self._lengths = np.concatenate([self._ids, ids]), np.concatenate(
                [self._lengths, lengths]
            )

        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)

    def _encode_each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments with the full tokenizer, returning flattened ids and the token count per segment."""
        id_lists = list(
            _encode_batch_ids(self._tokenizer, segments.cast(pa.string()).to_pylist())
        )
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.fromiter(
            map(len, id_lists), np.int32
        )

    def _merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to plain words, returning flattened ids and the token count per word."""
        data, offsets = _get_bytes_and_offsets(words)
        joined = (
            _bytes_to_unicode()[np.insert(data, offsets[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:JOINED_WORDS]
        chunks = (joined[start:end] for start, end in pairwise([*starts, len(joined)]))
        ids = np.fromiter(
            chain.from_iterable(_encode_batch_ids(self._merger, chunks)), "<u4"
        )
        is_separator = ids == self._merger.token_to_id(chr(_SEPARATOR))
        return ids[~is_separator], (
            np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ).astype(np.int32)


def _encode_batch_ids(
    tokenizer: Tokenizer, strings: Iterable[str]
) -> Iterable[list[int]]:
    """Yield each string's token ids via the batch API, the only one that skips expensive offset tracking."""
    return (
        tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids
        for string in strings
    )


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary values and their offsets, including the final end offset."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[0]
    return np.frombuffer(joined.as_py(), np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def _bytes_to_unicode() -> np.ndarray:
    """Return the byte-level BPE alphabet: printable bytes map to Latin-1, the rest to code points from U+0100."""
    is_remapped = np.array(
        [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
    )
    return np.where(is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)).astype(
        "<u2"
    )


def _find_guaranteed_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) marking where a byte-level pre-tokenizer always splits.

    Splits are guaranteed between a visible character and a space or newline, between such a newline and a letter,
    and between a letter and a period or comma.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_newline = data == ord("\n")
    # Visible ASCII and two-byte characters from U+00C0 onward contain no whitespace.
    is_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3) & (
        data[:-2] <= 0xDF
    )
    splits = np.zeros(len(data) + 1, bool)
    splits[2:-1] = is_visible & ((data[2:] == ord(" ")) | is_newline[2:])
    splits[1:-1] |= splits[:-2] & is_newline[:-1] & is_letter[1:]
    splits[1:-1] |= is_letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return splits


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that no tokenizer rule spans a guaranteed split and that plain words are encoded by BPE merges alone."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                    "dropout",
                ),
            )
        )
        and [token for token in model["vocab"] if chr(_SEPARATOR) in token]
        == [chr(_SEPARATOR)]
        and not any(
            token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )
