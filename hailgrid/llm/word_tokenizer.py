"""Tokenizers that encode each word independently, so that a word's tokens can be looked up instead of recomputed.

Text can be split at ASCII whitespace, and between an ASCII letter and sentence punctuation. The tokenizer's own
pre-tokenizer also splits there, so each piece is one pre-token or, as with "it's" and "1984", several consecutive ones.
Everything else, such as normalisation and special tokens, is handled by the tokenizer, which receives whole pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from hailgrid.llm.batches import release_memory

DEFAULT_FILE = "word_bpe_49k.json"
PUNCTUATION = ".,!?;:"
TOKEN_ID_DTYPE = np.dtype("<i4")

_WORDS_PER_CALL = 4096


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` file, by default from ``$TOKENIZER_DIR``, with truncation and padding disabled.

    Rejects tokenizers that preserve whitespace, such as byte-level ones. Only the calling process reads the file.
    """
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = "".join(f" It's  so{mark}\r\n" for mark in PUNCTUATION)
    words = [word for mark in PUNCTUATION for word in ("It's", "so", mark)]
    sample_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (sample, *words)
    )
    if sample_ids != [token_id for ids in ids_per_word for token_id in ids]:
        raise ValueError("This tokenizer does not encode each word on its own")
    return tokenizer


def id_bytes(word_col: str, tokenizer: Tokenizer) -> Column:
    """Encode a column of words as token IDs, packed as little-endian 32-bit integers."""
    broadcast_json = SparkContext.getOrCreate().broadcast(tokenizer.to_str())

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_tokenizer = Tokenizer.from_str(broadcast_json.value)
        for batch in batches:
            yield pa.array(
                [
                    np.array(ids, TOKEN_ID_DTYPE).tobytes()
                    for ids in encode_words(worker_tokenizer, batch.to_pylist())
                ],
                pa.binary(),
            )
        del worker_tokenizer
        release_memory()

    return encode_batches(col(word_col).cast("binary"))


def encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> Iterator[list[int]]:
    """Yield the token IDs of each word."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(words), _WORDS_PER_CALL):
        texts = [
            word.decode(errors="replace")
            for word in words[start : start + _WORDS_PER_CALL]
        ]
        yield from (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
